"""Tests for normalizing raw items into bronze columns, deriving class IDs and repairing values."""

from dataclasses import replace
from hashlib import sha256

import pytest

from slotlake.functions.text import WHITE_SPACE
from slotlake.operators.identity import add_class_id
from slotlake.operators.items import field, parse_item_fields
from slotlake.operators.normalize import normalize
from slotlake.operators.repair import repair, repair_counts, repair_times
from slotlake.sites import BUILT_IN_SITES, LIST, STABLE_GRID, SiteRules, TimeRepair
from slotlake.sources.folder import TableFolder
from slotlake.tables import BRONZE, PAYLOAD_COLUMNS, RAW_ITEMS, SILVER
from tests.support import (
    assert_same_rows,
    utc_time,
    make_df,
    collect_records,
    make_snapshot_row,
    values,
)

LIST_ITEM = {
    "date": "26/06/2025",
    "time": "17:30 - 18:25",
    "class_name": "Flow",
    "location": "Hall",
    "availability": "4 / 5",
}
MODAL_ITEM = {"date": "zaterdag 17 mei", "time": "11:00 - 11:45", "capacity": "3 / 4"}


def make_grid_item(start_time="9:00 AM", occupancy="8/10"):
    details = ["Flow 🔥", start_time, "All", "Kim", "Hall", occupancy]
    return {"details": details, "week_day": "Week 1 Zondag", "date": "18/05/2025"}


def normalize_items(spark, *items, sites=BUILT_IN_SITES):
    rows = [
        make_snapshot_row(snapshot_id, source, item)
        for snapshot_id, (source, item) in enumerate(items)
    ]
    return normalize(make_df(spark, RAW_ITEMS, rows), sites).select(*BRONZE.columns)


def test_field_extraction_requires_single_valid_json_object(spark):
    # The malformed inputs are synthetic.
    cases = {
        '{"a": "x"}': "x",
        ' {"a": 7}\n': "7",
        '{"a": ["x", 1]}': '["x",1]',
        '{"a": "first", "a": "last"}': "last",
        '{"A": "x", "b": {"a": "nested"}}': None,
        '{"a": "x", "b": "cut': None,
        '{"a": "x"} and more': None,
        '{"a": "x"}]': None,
        '{"a": "x"}, {"a": "y"}': None,
        '[{"a": "x"}]': None,
        "{'a': 'x'}": None,
    }
    raw_df = make_df(spark, "raw string", [{"raw": raw} for raw in cases])
    parsed_df = parse_item_fields(raw_df, ["a", "A"]).withColumn("a", field("a"))
    assert dict(values(parsed_df, "raw", "a")) == cases


def test_count_parsing_requires_exactly_two_integers(spark):
    cases = {
        "3 / 5": (3, 5),
        "3/5": (3, 5),
        "3 of 5": (3, 5),
        "-1 /\t+200": (-1, 200),
        **dict.fromkeys(
            ["Unknown", "5", "1/2/3", "x / 5", "1.0/2", "1/2147483648"], (None, None)
        ),
    }
    bronze_df = normalize_items(
        spark, *(("feed-a", {"available": text}) for text in cases)
    )
    assert values(bronze_df, "spots_available", "capacity", order="id") == list(
        cases.values()
    )


def test_start_and_end_times_are_parsed_independently(spark):
    cases = {
        ("26/06/2025", "17:30 - 18:25"): (
            utc_time("06-26 17:30"),
            utc_time("06-26 18:25"),
        ),
        ("2025-9-1", "9:5"): (utc_time("09-01 09:05"), None),
        ("1/9/2025", "24:00 - 0:30"): (None, utc_time("09-01 00:30")),
        ("1/9/2025", "23:30 - 00:20"): (
            utc_time("09-01 23:30"),
            utc_time("09-01 00:20"),
        ),
        ("31/02/2025", "9:00"): (None, None),
        ("1/9/2025", "9:00 AM"): (None, None),
        ("1/9/2025", "11:00-11:45"): (None, None),
    }
    bronze_df = normalize_items(
        spark, *(("feed-a", {"date": date, "time": time}) for date, time in cases)
    )
    assert values(bronze_df, "start_ts", "end_ts", order="id") == list(cases.values())


def test_each_site_family_has_its_own_aliases_and_defaults(spark):
    conflicting_aliases = {
        "class_name": "",
        "title": "Title",
        "name": "Name",
        "studio": "S",
        "address": "A",
    }
    bronze_df = normalize_items(
        spark,
        ("feed-a", conflicting_aliases),
        ("card-a", conflicting_aliases),
        ("CARD-a", conflicting_aliases),
        ("modal-a", MODAL_ITEM),
        ("grid-a", make_grid_item()),
        ("grid-a", {**conflicting_aliases, "details": ["Flow", "13:00"]}),
    )
    assert values(bronze_df, "class_name", "location", order="id") == [
        ("Title", "S"),
        ("Name", "A"),
        ("Title", "S"),
        ("Group Class", "Unknown Location"),
        ("Flow 🔥", "Hall"),
        ("ROW Class", "ROW Studio"),
    ]


def test_all_whitespace_characters_are_trimmed_from_each_key_field(spark):
    base_item = {name: LIST_ITEM[name] for name in LIST.key}
    items = [
        base_item | {name: template.format(char)}
        for name in base_item
        for char in f"{WHITE_SPACE}\x1c\u200b"
        for template in ("{}a", "a{}", "{}", "a{}b", "a{0}|{0}b")
    ]
    bronze_df = make_df(
        spark,
        BRONZE,
        [make_snapshot_row(id, "list-a", item) for id, item in enumerate(items)],
    )
    expected_keys = [
        "|".join(text.strip(WHITE_SPACE).lower() for text in item.values())
        for item in items
    ]
    assert values(add_class_id(bronze_df), "class_key", order="id") == expected_keys


def test_class_keys_ignore_case_and_surrounding_whitespace(spark):
    bronze_df = normalize_items(
        spark,
        ("list-a", LIST_ITEM),
        (
            "list-a",
            {**LIST_ITEM, "class_name": "\tFLOW\N{NO-BREAK SPACE}", "availability": ""},
        ),
        ("list-a", {**LIST_ITEM, "class_name": "", "type": "Flow"}),
        ("modal-a", MODAL_ITEM),
        ("grid-a", make_grid_item()),
        ("feed-a", LIST_ITEM),
    )
    keys, ids = zip(
        *values(add_class_id(bronze_df), "class_key", "class_id", order="id")
    )
    assert keys == (
        *["26/06/2025|17:30 - 18:25|flow|hall"] * 3,
        "zaterdag 17 mei|11:00 - 11:45|unknown|unknown",
        'week 1 zondag|["flow 🔥","9:00 am","all","kim","hall","8/10"]',
        "flow|2025-06-26 17:30:00+00:00|hall",
    )
    assert set(ids[:3]) == {"list-a:" + sha256(keys[0].encode()).hexdigest()[:32]}


def test_stable_grid_key_ignores_occupancy_changes(spark):
    bronze_df = normalize_items(
        spark,
        ("grid-a", make_grid_item()),
        ("grid-a", make_grid_item(occupancy="9/10")),
    )
    stable_sites = BUILT_IN_SITES.register(STABLE_GRID)
    assert len(set(values(add_class_id(bronze_df), "class_id"))) == 2
    assert len(set(values(add_class_id(bronze_df, stable_sites), "class_id"))) == 1


def test_time_repair_uses_site_family_locale(spark):
    bronze_df = normalize_items(
        spark,
        ("list-a", {"date": "SATURDAY 21 JUNE", "time": "09:00 - 09:55"}),
        ("modal-a", MODAL_ITEM),
        ("grid-a", make_grid_item("12:10 am")),
        ("grid-a", make_grid_item("13:00")),
        ("list-a", {"date": "SATURDAY 21 JUNE", "time": "09:00"}),
        ("list-a", MODAL_ITEM),
        ("card-a", {"date": "SATURDAY 21 JUNE", "time": "09:00 - 09:55"}),
    )
    assert values(
        repair_times(bronze_df), "start_ts", "end_ts", "times_repaired", order="id"
    ) == [
        (utc_time("06-21 09:00"), utc_time("06-21 09:55"), True),
        (utc_time("05-17 11:00"), utc_time("05-17 11:45"), True),
        (utc_time("05-18 00:10"), utc_time("05-18 01:00"), True),
        (utc_time("05-18 13:00"), None, False),
        *[(None, None, False)] * 3,
    ]
    assert (
        values(repair_times(bronze_df, year=2026), "start_ts", order="id")[0].year
        == 2026
    )


def test_counts_are_repaired_only_where_capacity_is_missing(spark):
    rows = [
        make_snapshot_row(1, "modal-a", {"capacity": "3 / 4"}),
        make_snapshot_row(
            2, "modal-a", {"capacity": "? / 5"}, capacity=0, spots_available=2
        ),
        make_snapshot_row(3, "modal-a", {"capacity": "3/4"}),
        make_snapshot_row(4, "modal-a", {"capacity": "3 / ?"}),
        make_snapshot_row(5, "modal-a", {"capacity": "3 / 4"}, capacity=9),
        make_snapshot_row(6, "card-a", {"availability": "3 / 4"}),
    ]
    expected = [(3, 4), (2, 5), (None, None), (None, None), (None, 9), (None, None)]
    for repair_fn in (repair_counts, repair):
        repaired_df = repair_fn(make_df(spark, BRONZE, rows))
        assert (
            values(repaired_df, "spots_available", "capacity", order="id") == expected
        )


def test_sample_tables_are_reproducible_from_raw_items(spark, test_data):
    tables = TableFolder(spark, str(test_data / "sf0.01"))
    bronze_df = tables.read(BRONZE)
    renormalized_df = normalize(bronze_df.drop("item_uid", *PAYLOAD_COLUMNS)).select(
        *BRONZE.columns
    )
    assert_same_rows(collect_records(renormalized_df), collect_records(bronze_df))

    stored_df = tables.read(SILVER).where("class_id RLIKE ':[0-9a-f]{32}$'")
    stored_df = stored_df.selectExpr(
        "source_snapshot_id AS id", "class_id", *PAYLOAD_COLUMNS
    ).dropna(subset="id")
    derived_df = (
        repair(add_class_id(bronze_df))
        .select(*stored_df.columns)
        .join(stored_df, "id", "left_semi")
    )
    assert_same_rows(collect_records(derived_df), collect_records(stored_df))


def test_registered_rules_apply_only_to_matching_sources(spark):
    gym_rules = SiteRules(
        "gym-",
        aliases={"class_name": ("Name", "lesson.title")},
        key=("Name",),
        time_repair=TimeRepair(worded_date="day", start="from", minutes=30),
    )
    longer_prefix_rules = replace(
        LIST, prefix="list-x", defaults={"instructor": "Staff"}
    )
    sites = BUILT_IN_SITES.register(gym_rules).register(longer_prefix_rules)
    item = {
        "name": "built in",
        "lesson.title": "own",
        "day": "3 July",
        "from": "7:00 PM",
    }
    bronze_df = normalize_items(
        spark, ("gym-a", item), ("list-x1", item), ("list-a", item), sites=sites
    )
    assert values(
        repair(bronze_df, sites), "class_name", "instructor", "end_ts", order="id"
    ) == [
        ("own", None, utc_time("07-03 19:30")),
        ("built in", "Staff", None),
        ("built in", None, None),
    ]


def test_site_rules_reject_unknown_columns():
    with pytest.raises(ValueError, match="coach"):
        SiteRules("gym-", aliases={"coach": ("trainer",)})
