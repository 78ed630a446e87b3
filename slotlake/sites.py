"""Parsing rules per site family, defined as data so that all sources share a single scan.

Sources are matched to families by name prefix. To add a family, define its :class:`SiteRules`
and pass ``BUILT_IN_SITES.register(rules)`` to a job as ``sites``.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotlake.functions.dates import DUTCH_MONTHS, ENGLISH_MONTHS
from slotlake.functions.occupancy import COUNT_SEPARATOR
from slotlake.operators.items import DetailField, Field

Setting = TypeVar("Setting")

# Candidate item fields for each common column, in priority order.
DEFAULT_ALIASES: Mapping[str, Sequence[Field]] = {
    "item_uid": ("id", "uid", "external_id", "slug"),
    "class_name": ("class_name", "title", "name", "type"),
    "instructor": ("instructor", "teacher"),
    "location": ("location", "studio", "address"),
    "date_text": ("date", "start_date"),
    "time_text": ("time", "start_time", "hour"),
    "occupancy_text": ("availability", "available", "spots_available", "free_spots"),
    "status": ("status", "booking_status", "state"),
    "url": ("url", "link"),
}


@dataclass(frozen=True)
class TimeRepair:
    """Fallback fields for class times that could not be parsed at ingestion. Unset by default.

    Attributes:
        day_first_date: Field that may contain a date like ``3/6/2025``.
        worded_date: Field that may contain a date like ``FRIDAY 6 JUNE``, using one of ``months``.
        slot: Field with a time range like ``09:00 - 09:50``.
        start: Field with only a 12-hour or 24-hour start time. The duration is ``minutes``.
    """

    day_first_date: Field | None = None
    worded_date: Field | None = None
    months: Sequence[str] = ENGLISH_MONTHS
    slot: Field | None = None
    start: Field | None = None
    minutes: int = 50

    def fields(self) -> tuple[Field | None, ...]:
        return self.day_first_date, self.worded_date, self.slot, self.start


@dataclass(frozen=True)
class CountRepair:
    """Fallback field and separator for occupancy strings that could not be parsed at ingestion."""

    occupancy: Field | None = None
    separator: str = COUNT_SEPARATOR


@dataclass(frozen=True)
class ListingFields:
    """Fields that identify a family's classes when analyzing raw observations."""

    title: str
    detail: str
    readable_key: Sequence[str]


@dataclass(frozen=True)
class SiteRules:
    """Parsing rules for items from sources whose names start with ``prefix``.

    Attributes:
        aliases: Candidate fields per column. Unlisted columns use ``DEFAULT_ALIASES``.
        defaults: Default value per column, used when none of its aliases has a value.
        key: Fields that form the natural key of a class.
        time_repair: Recovers class times for snapshots ingested without a start time.
        count_repair: Recovers counts for snapshots ingested without a capacity.
        slot: Field that contains the time slot.
        occupancy: Field that contains the occupancy.
        listing: Set for families whose items identify their class in top-level fields.
    """

    prefix: str
    aliases: Mapping[str, Sequence[Field]] = dataclasses.field(default_factory=dict)
    defaults: Mapping[str, str] = dataclasses.field(default_factory=dict)
    key: Sequence[Field] = ("class_name", "start_ts", "location")
    time_repair: TimeRepair = TimeRepair()
    count_repair: CountRepair = CountRepair()
    slot: str = "time"
    occupancy: str = "availability"
    listing: ListingFields | None = None

    def __post_init__(self) -> None:
        unknown_columns = {*self.aliases, *self.defaults} - set(DEFAULT_ALIASES)
        if unknown_columns:
            raise ValueError(
                f"Rules for {self.prefix!r} name unknown columns: {sorted(unknown_columns)}"
            )
        if not self.key:
            raise ValueError(f"Rules for {self.prefix!r} need at least one key field")


DEFAULT_SITE_RULES = SiteRules(prefix="")


@dataclass(frozen=True, eq=False)
class SiteRegistry:
    """Registry of the site families available to a job. Unmatched sources use the default rules.

    Building the column expressions takes longer than processing a small batch, so operators cache
    them per registry instance.
    """

    families: tuple[SiteRules, ...]

    def register(self, rules: SiteRules) -> SiteRegistry:
        """Return a new registry with ``rules`` added, replacing any rules with the same prefix."""
        return SiteRegistry(
            (
                *(family for family in self.families if family.prefix != rules.prefix),
                rules,
            )
        )

    def fields(
        self, get_fields: Callable[[SiteRules], Iterable[Field | None]]
    ) -> set[Field]:
        """Collect the fields that ``get_fields`` returns for the default and registered rules."""
        all_rules = (DEFAULT_SITE_RULES, *self.families)
        return {
            field
            for rules in all_rules
            for field in get_fields(rules)
            if field is not None
        }

    def choose(
        self,
        get_setting: Callable[[SiteRules], Setting],
        build_column: Callable[[Setting], Column],
    ) -> Column:
        """Build a CASE WHEN that evaluates ``build_column(get_setting(rules))`` per source.

        The longest matching prefix takes precedence. No branch is added for a family whose setting
        equals the one it would inherit.
        """
        applied_rules = [DEFAULT_SITE_RULES]
        column = build_column(get_setting(DEFAULT_SITE_RULES))
        for rules in sorted(self.families, key=lambda family: len(family.prefix)):
            parent_rules = [
                parent
                for parent in applied_rules
                if rules.prefix.startswith(parent.prefix)
            ][-1]
            if get_setting(rules) != get_setting(parent_rules):
                column = F.when(
                    matches_source_prefix(rules), build_column(get_setting(rules))
                ).otherwise(column)
                applied_rules.append(rules)
        return column

    def has_listing(self) -> Column:
        """Return a predicate for rows whose site family defines :class:`ListingFields`."""
        predicate = F.lit(False)
        for rules in sorted(self.families, key=lambda family: len(family.prefix)):
            predicate = (
                predicate | matches_source_prefix(rules)
                if rules.listing
                else predicate & ~matches_source_prefix(rules)
            )
        return predicate


def matches_source_prefix(rules: SiteRules) -> Column:
    """Return a predicate for rows whose source starts with ``rules.prefix`` (case-sensitive)."""
    return F.col("source").startswith(rules.prefix)


LIST = SiteRules(
    prefix="list-",
    key=("date", "time", "class_name", "location"),
    time_repair=TimeRepair(day_first_date="date", worded_date="date", slot="time"),
    count_repair=CountRepair("availability"),
    listing=ListingFields(
        "class_name", "location", readable_key=("time", "class_name", "location")
    ),
)

CARD = SiteRules(
    prefix="card-",
    aliases={
        "class_name": ("name", "class_name", "title", "type"),
        "location": ("address", "location", "studio"),
    },
    key=("name", "date", "hour", "address", "instructor"),
    slot="hour",
    listing=ListingFields(
        "name", "address", readable_key=("hour", "instructor", "name")
    ),
)

MODAL = SiteRules(
    prefix="modal-",
    defaults={"class_name": "Group Class", "location": "Unknown Location"},
    key=("date", "time", "instructor", "description"),
    time_repair=TimeRepair(worded_date="date", months=DUTCH_MONTHS, slot="time"),
    count_repair=CountRepair("capacity"),
    occupancy="capacity",
    listing=ListingFields(
        "description", "instructor", readable_key=("time", "instructor")
    ),
)

# A grid item's details are positional: name, time, level, instructor, location and occupancy.
# If the list is shorter, the missing field cannot be determined.
GRID = SiteRules(
    prefix="grid-",
    aliases={
        "class_name": (DetailField(0, min_length=6),),
        "time_text": (DetailField(1, min_length=6),),
        "instructor": (DetailField(3, min_length=6),),
        "location": (DetailField(4, min_length=6),),
        "occupancy_text": (DetailField(5), *DEFAULT_ALIASES["occupancy_text"]),
    },
    defaults={"class_name": "ROW Class", "location": "ROW Studio"},
    key=("week_day", "details"),
    time_repair=TimeRepair(day_first_date="date", start=DetailField(1), minutes=50),
    count_repair=CountRepair(DetailField(5), "/"),
)

# The default grid key includes occupancy, so every booking creates a new class record. This key
# excludes it and is stable across bookings.
STABLE_GRID = dataclasses.replace(
    GRID, key=("date", DetailField(1), DetailField(0), DetailField(4))
)

BUILT_IN_SITES = SiteRegistry((LIST, CARD, MODAL, GRID))
