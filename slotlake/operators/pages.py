"""Extract class listings from stored timetable pages, with one extractor per page layout.

Each extractor takes the parsed elements for its layout and returns the capture columns, ``pos``
(the item's zero-based position on the page) and the item's fields under the site's own names.
Aggregations and windows never span pages, so they all reuse a single shuffle by page.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlake.functions import dates
from slotlake.functions.text import get_split_part, pieces
from slotlake.operators.markup import (
    ElementSelector,
    deduplicate_page_elements,
    parse_pages,
    read_elements,
)
from slotlake.session import materialize

CAPTURE_COLUMNS = ("page_id", "run_id", "source", "scraped_at")

# CSS classes of the booking widgets that the sites embed.
GROUP = "ScheduleListGroup"
GROUP_DATE = "ScheduleListGroup_date"
GROUP_HEADER = "ScheduleListGroup_header"
ITEM = "ScheduleListItem"
ITEM_TIME = "ScheduleListItem_time"
ITEM_TITLE = "ScheduleListItem_title"
ITEM_LOCATION = "ScheduleListItem_location"
ITEM_PARTICIPANTS = "ScheduleListItem_participants"
ITEM_COUNT = "level-left"
BOOK_COLUMN = "ScheduleListItem_bookColumn"
BOOK_BUTTON = "SessionBookButton"
MODAL = "modal-content"
MODAL_BODY = "modal-body"
WEEK_CARD = "bs-week-card"
WEEK_CELLS = (
    "bs-week__cardMode__offerRow__item",
    "bs-week__cardMode__offerRow__offer-wrapper",
)

TIMETABLE_BLOCKS = (
    GROUP,
    GROUP_DATE,
    GROUP_HEADER,
    ITEM,
    MODAL,
    MODAL_BODY,
    WEEK_CARD,
    *WEEK_CELLS,
)

# Field names for a card's leading text lines, in order. The button label adds one more line.
CARD_LINES = ("hour", "name", "instructor", "address", "availability")
CARD_KEYWORD = "REFORM"

# Button labels that mark the end of a class entry in a grid cell.
GRID_TERMINATORS = ("RESERVEER", "WACHTLIJST", "BINNENKORT BESCHIKBAAR")

# Regexes that classify the lines of a modal. The four MODAL_LINES patterns are mutually exclusive.
MODAL_GREETINGS = "Welkom bij|Tot snel!"
MODAL_LINES = {
    "date": "(?i:" + "|".join(dates.DUTCH_WEEKDAYS) + ") [0-9]{2} [A-Za-z]+",
    "time": "[0-9]{2}:[0-9]{2} *- *[0-9]{2}:[0-9]{2}",
    "capacity": "[0-9]+ */ *[0-9]+",
    "instructor": "(?!.*(?i:pilates|reformer|core|lichaam))[A-Za-z ]+",
}
MODAL_DESCRIPTION = "(?i)pilates"


def _has_classes(*css_classes: str) -> Column:
    return reduce(
        Column.__and__, (F.array_contains("classes", name) for name in css_classes)
    )


def _is_div_with_classes(*css_classes: str) -> Column:
    return (F.col("tag") == "div") & _has_classes(*css_classes)


def _enclosing(*css_classes: str) -> Column:
    """Return the positions of ancestor-or-self elements that have any of ``css_classes``."""
    return F.filter("path", lambda node: node["css"].isin(*css_classes))["pos"]


def _is_inside(css_class: str) -> Column:
    """Check whether the element has an ancestor with ``css_class`` inside its block."""
    return F.exists(
        _enclosing(css_class), lambda pos: (pos > F.col("block")) & (pos < F.col("pos"))
    )


def _first_descendant_text(condition: Column) -> Column:
    """Return the text of the block's first descendant that matches ``condition``."""
    return F.min_by(
        "text", F.when(condition & (F.col("pos") > F.col("block")), F.col("pos"))
    )


def _explode_by_block(elements: DataFrame, *css_classes: str) -> DataFrame:
    """Explode each element into one row per enclosing ``block`` with any of ``css_classes``."""
    return elements.withColumn("block", F.explode(_enclosing(*css_classes)))


def _add_item_positions(
    items: DataFrame, order_by: Sequence[str], fields: Sequence[Column | str]
) -> DataFrame:
    pos = F.row_number().over(Window.partitionBy("page_id").orderBy(*order_by)) - 1
    return items.select(*CAPTURE_COLUMNS, pos.alias("pos"), *fields)


def _is_header(layout: str) -> Column:
    if layout == "list":
        return _has_classes(GROUP_DATE)
    return (
        _is_div_with_classes(GROUP_DATE, "heading")
        if layout == "studio"
        else _is_div_with_classes(GROUP_HEADER)
    )


def parse_header_date(header: Column, layout: str, year: int | None = None) -> Column:
    """Convert a day header like ``SATURDAY 10 MAY`` to ``10/05/2025``.

    Unparsable headers are returned unchanged. List pages accept any month name and map unknown
    ones to month 00. Studio pages require a three-letter month, and card pages an uppercase weekday
    and a full month name; both require a valid date. ``year`` defaults to the capture year.
    """
    weekday_pattern = (
        "|".join(dates.ENGLISH_WEEKDAYS).upper() if layout == "card" else r"\S+"
    )
    pattern = rf"\A(?:{weekday_pattern})\s([0-9]{{1,2}})\s(\S+)" + (
        "" if layout == "list" else r"\z"
    )
    day, month_name = (F.regexp_extract(header, pattern, group) for group in (1, 2))
    class_year = F.year("scraped_at") if year is None else F.lit(year)
    if layout == "list":
        month = dates.parse_month_name(
            month_name, dates.ENGLISH_MONTHS, dates.SHORT_ENGLISH_MONTHS
        )
        date_text = F.format_string(
            "%s/%02d/%04d", F.lpad(day, 2, "0"), F.zeroifnull(month), class_year
        )
        formatted_date = F.when(day != "", date_text)
    else:
        months = (
            dates.ENGLISH_MONTHS if layout == "card" else dates.SHORT_ENGLISH_MONTHS
        )
        date = dates.try_make_date(
            class_year, dates.parse_month_name(month_name, months), day
        )
        formatted_date = F.date_format(date, dates.DAY_FIRST_FORMAT)
    is_today = (header if layout == "card" else F.upper(header)) == "TODAY"
    today = F.when(is_today, F.date_format("scraped_at", dates.DAY_FIRST_FORMAT))
    return F.coalesce(today, formatted_date, header)


def extract_page_elements(
    pages: DataFrame, css_classes: Collection[str] = TIMETABLE_BLOCKS
) -> DataFrame:
    """Extract the elements that have any of ``css_classes``, with their nesting and visible text."""
    elements = read_elements(
        pages.select("page_id", "html"), ElementSelector(css_classes)
    )
    return elements.drop("has_own_text", "path")


def extract_date_headers(pages: DataFrame, year: int | None = None) -> DataFrame:
    """Extract each day ``header`` and its parsed ``date`` from list, studio and card pages."""
    layouts = ("list", "studio", "card")

    def dispatch_by_layout(build_expr: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("layout") == name, build_expr(name)) for name in layouts)
        )

    headers = (
        read_elements(
            pages, dict.fromkeys(layouts, ElementSelector((GROUP_DATE, GROUP_HEADER)))
        )
        .where(dispatch_by_layout(_is_header))
        .select(*CAPTURE_COLUMNS, "pos", "layout", F.col("text").alias("header"))
    )
    date = dispatch_by_layout(
        lambda name: parse_header_date(F.col("header"), name, year)
    )
    return _add_item_positions(
        headers, ["pos"], ["layout", "header", date.alias("date")]
    )


def _extract_day_group_items(
    elements: DataFrame, layout: str, fields: Mapping[str, Column]
) -> DataFrame:
    """Return one row per item in a day group, with the group's date and the item's ``fields``.

    Each field takes the text of the first descendant that matches its condition.
    """
    conditions = {"header": _is_header(layout), **fields}
    # A day group only needs its header, so other elements are exploded by item only.
    block_positions = F.when(_is_header(layout), _enclosing(GROUP, ITEM)).otherwise(
        _enclosing(ITEM)
    )
    is_item = (F.col("pos") == F.col("block")) & _has_classes(ITEM)
    blocks = (
        elements.withColumn("block", F.explode(block_positions))
        # Precompute the conditions to keep the classes and path columns out of the sort aggregate.
        .withColumns(
            {"group": F.when(is_item, F.array_max(_enclosing(GROUP))), **conditions}
        )
        .groupBy(*CAPTURE_COLUMNS, "block")
        .agg(
            F.max("group").alias("group"),
            *(_first_descendant_text(F.col(name)).alias(name) for name in conditions),
        )
    )
    day_group_window = Window.partitionBy("page_id", F.coalesce("group", "block"))
    group_header = F.max(F.when(F.isnull("group"), F.col("header"))).over(
        day_group_window
    )
    items = blocks.withColumn("header", group_header).where(
        F.col("group") < F.col("block")
    )
    date = parse_header_date(F.col("header"), layout)
    return _add_item_positions(items, ["block"], [date.alias("date"), *fields])


def list_items(elements: DataFrame) -> DataFrame:
    """Extract classes and their occupancy from ``list`` pages, which group classes by day."""
    fields = {
        "time": _has_classes(ITEM_TIME),
        "class_name": _has_classes(ITEM_TITLE),
        "location": _has_classes(ITEM_LOCATION),
        "availability": _has_classes(ITEM_COUNT) & _is_inside(ITEM_PARTICIPANTS),
        "booking_status": _has_classes(BOOK_BUTTON),
    }
    placeholders = {
        "location": "Location not specified",
        "availability": "Not specified",
        "booking_status": "Unknown",
    }
    items = _extract_day_group_items(elements, "list", fields)
    return items.withColumn("time", get_split_part(F.col("time"), "\n", 0)).fillna(
        placeholders
    )


def studio_items(elements: DataFrame) -> DataFrame:
    """Extract classes from ``studio`` pages, the list sites' alternate layout without occupancy."""
    fields = {
        "type": _has_classes(ITEM_TITLE),
        "time": _has_classes(ITEM_TIME),
        "location": (F.col("tag") == "span") & _is_inside(ITEM_LOCATION),
        "status": _has_classes(BOOK_BUTTON) & _is_inside(BOOK_COLUMN),
    }
    return _extract_day_group_items(elements, "studio", fields)


def card_items(elements: DataFrame, keyword: str = CARD_KEYWORD) -> DataFrame:
    """Extract complete, bookable cards containing ``keyword``, dated by the preceding header."""
    blocks = elements.select(
        *CAPTURE_COLUMNS,
        "pos",
        F.when(_is_header("card"), F.col("text")).alias("header"),
        F.when(_is_div_with_classes(ITEM, "is-bookable"), F.col("text")).alias("card"),
    )
    preceding_window = (
        Window.partitionBy("page_id")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cards = blocks.withColumns(
        {
            "header": F.coalesce(
                F.last("header", ignorenulls=True).over(preceding_window), F.lit("")
            ),
            "lines": pieces(F.col("card"), "\n"),
        }
    ).where(F.col("card").contains(keyword) & (F.array_size("lines") > len(CARD_LINES)))
    fields = [
        F.get("lines", index).alias(name) for index, name in enumerate(CARD_LINES)
    ]
    return _add_item_positions(
        cards,
        ["pos"],
        [parse_header_date(F.col("header"), "card").alias("date"), *fields],
    )


def modal_items(elements: DataFrame) -> DataFrame:
    """Extract classes from Dutch-language modals, classifying their unlabelled lines by regex."""
    lines = F.filter(
        pieces(F.col("body"), "\n"), lambda line: ~line.rlike(MODAL_GREETINGS)
    )
    bodies = (
        _explode_by_block(elements, MODAL)
        .groupBy(*CAPTURE_COLUMNS, "block")
        .agg(_first_descendant_text(_has_classes(MODAL_BODY)).alias("body"))
        .where(F.isnotnull("body"))
        .withColumn("lines", lines)
    )

    def get_matching_line(pattern: str, index: int) -> Column:
        matches = F.filter("lines", lambda line: line.rlike(pattern))
        return F.coalesce(F.try_element_at(matches, F.lit(index)), F.lit(""))

    fields = [
        get_matching_line(rf"\A{pattern}\z", -1).alias(name)
        for name, pattern in MODAL_LINES.items()
    ]
    any_field_pattern = "|".join(MODAL_LINES.values())
    description = get_matching_line(
        rf"\A(?!(?:{any_field_pattern})\z).*{MODAL_DESCRIPTION}", 1
    )
    return _add_item_positions(
        bodies, ["block"], [*fields, description.alias("description")]
    )


def _extract_grid_tokens(elements: DataFrame) -> DataFrame:
    """Return the distinct texts (``token``) of each grid cell (``block``), with its ``weekday``."""
    card_pos = F.array_max(
        F.filter(_enclosing(WEEK_CARD), lambda pos: pos < F.col("block"))
    )
    # Keep a null-token row per cell until cells are numbered, since empty cells also count as days.
    token = F.when(
        F.col("has_own_text") & (F.col("pos") > F.col("block")), F.col("text")
    )
    cell_index = (
        F.dense_rank().over(Window.partitionBy("page_id", "card").orderBy("block")) - 1
    )
    return (
        _explode_by_block(elements, *WEEK_CELLS)
        .groupBy(
            *CAPTURE_COLUMNS,
            "page_no",
            "block",
            card_pos.alias("card"),
            token.alias("token"),
        )
        .agg(F.min("pos").alias("pos"))
        .where(F.isnotnull("card"))
        .withColumn("weekday", cell_index % 7)
        .where(F.isnotnull("token"))
    )


def grid_items(
    elements: DataFrame, terminators: Sequence[str] = GRID_TERMINATORS
) -> DataFrame:
    """Extract classes from week grids, splitting cell tokens into ``details`` at each button label.

    Page 1 shows the week of the capture, and a card's cells run from Monday to Sunday, row by row.
    """
    is_terminator = F.col("token").isin(*terminators)
    cell_window = Window.partitionBy("page_id", "block")
    preceding_window = cell_window.orderBy("pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.when(~is_terminator, F.struct("pos", "token")))
    )
    segments = (
        _extract_grid_tokens(elements)
        .withColumn("stretch", F.count_if(is_terminator).over(preceding_window))
        .groupBy(*CAPTURE_COLUMNS, "page_no", "block", "weekday", "stretch")
        .agg(
            sorted_tokens["token"].alias("details"),
            F.max(F.when(is_terminator, F.col("token"))).alias("status"),
        )
    )
    # The label of an empty segment carries over to the next class if that class has no label.
    unused_label = F.when(F.array_size("details") == 0, F.col("status"))
    classes = segments.withColumn(
        "status",
        F.coalesce("status", F.lag(unused_label).over(cell_window.orderBy("stretch"))),
    ).where(F.array_size("details") > 0)

    day_name = dates.weekday_name(F.col("weekday"), dates.DUTCH_WEEKDAYS)
    date = F.date_add(
        dates.week_start("scraped_at"), (F.col("page_no") - 1) * 7 + F.col("weekday")
    )
    fields = [
        F.format_string("Week %d %s", "page_no", day_name).alias("week_day"),
        F.date_format(date, dates.DAY_FIRST_FORMAT).alias("date"),
        "status",
        "details",
    ]
    return _add_item_positions(classes, ["block", "stretch"], fields)


_LIST_CLASSES = (
    GROUP,
    GROUP_DATE,
    ITEM,
    ITEM_TIME,
    ITEM_TITLE,
    ITEM_LOCATION,
    ITEM_PARTICIPANTS,
    ITEM_COUNT,
    BOOK_BUTTON,
)

# Maps each layout to its element selector and item extractor.
EXTRACTORS: Mapping[str, tuple[ElementSelector, Callable[[DataFrame], DataFrame]]] = {
    "list": (ElementSelector(_LIST_CLASSES), list_items),
    "studio": (
        ElementSelector((GROUP, ITEM, ITEM_LOCATION, BOOK_COLUMN), descendants=True),
        studio_items,
    ),
    "card": (ElementSelector((GROUP_HEADER, ITEM)), card_items),
    "modal": (ElementSelector((MODAL, MODAL_BODY)), modal_items),
    "grid": (ElementSelector((WEEK_CARD, *WEEK_CELLS), descendants=True), grid_items),
}


def extract_items(pages: DataFrame, *layouts: str) -> dict[str, DataFrame]:
    """Extract the items for each of ``layouts``, scanning and parsing the pages only once."""
    parsed = parse_pages(pages, {layout: EXTRACTORS[layout][0] for layout in layouts})
    if len(layouts) > 1:
        parsed = materialize(parsed, "page-elements", partition_by="layout")
    return {
        layout: EXTRACTORS[layout][1](
            deduplicate_page_elements(parsed.where(F.col("layout") == layout))
        )
        for layout in layouts
    }
