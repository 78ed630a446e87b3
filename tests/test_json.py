"""Tests that JSON parsing in Spark matches Python's. The malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from slotlake.functions import json_variant
from slotlake.operators import captures
from slotlake.operators.items import details, parse_item_fields
from slotlake.operators.quality import profile_field_drift
from slotlake.queries.inputs import read
from slotlake.tables import BRONZE, CAPTURE_FILES
from tests.awkward import generate_edge_case_tables
from tests.support import make_df, physical_plan, make_snapshot_row, values

FULL_TEXTS = [
    '[{"title":"A"},{"title":"B"}]',
    "[1,2] junk",
    '[{"title": "A"}, {}], {"title": "B"}',
    '{"data": [{"title": "é \\" ]"}, [1.5, null], {}], "more": {"a": true}} ',
]
TRUNCATED_TEXTS = sorted(
    {
        text[start:end]
        for text in FULL_TEXTS
        for end in range(99)
        for start in range(end + 1)
    }
)


def try_parse_json(text):
    """Return the parsed value in a one-element list, or an empty list if the JSON is invalid."""
    try:
        return [json.loads(text)]
    except ValueError:
        return []


def test_truncated_file_validity_matches_python_parser(spark):
    rows = [
        {"file_path": f"{n:05d}.json", "content": text}
        for n, text in enumerate(TRUNCATED_TEXTS)
    ]
    files_df = make_df(spark, CAPTURE_FILES, rows)
    validity = values(captures.build_file_runs(files_df), "is_valid", order="file_path")
    assert validity == [bool(try_parse_json(text)) for text in TRUNCATED_TEXTS]
    assert all(values(captures.file_items(files_df), "is_valid"))


def test_truncated_item_object_detection_matches_python_parser(spark):
    bronze_df = make_df(
        spark,
        BRONZE,
        [make_snapshot_row(id, item=text) for id, text in enumerate(TRUNCATED_TEXTS)],
    )
    objects_per_text = [
        [value for value in try_parse_json(text) if isinstance(value, dict)]
        for text in TRUNCATED_TEXTS
    ]
    assert values(parse_item_fields(bronze_df), "is_object", order="id") == [
        bool(objects) for objects in objects_per_text
    ]
    title_count = sum(
        "title" in value for objects in objects_per_text for value in objects
    )
    assert values(
        profile_field_drift(bronze_df).where("field = 'title'"), "present"
    ) == [title_count]


def test_stringified_array_is_not_parsed_as_array(spark):
    cases = {
        r'{"details": ["a", "[b]"]}': ["a", "[b]"],
        r'{"details": "[\"a\",\"b\"]"}': None,
        r'{"details": " [1]"}': None,
        r'{"details": "\u005B1]"}': None,
        r'{"note": "[", "details": []}': [],
    }
    bronze_df = make_df(
        spark,
        BRONZE,
        [make_snapshot_row(id, item=text) for id, text in enumerate(cases)],
    )
    parsed_df = parse_item_fields(bronze_df).withColumn("details", details())
    assert values(parsed_df, "details", order="id") == list(cases.values())


EDGE_CASE_FILES = {
    '[{"a": 1, "a": 2}]': ['{"a":1,"a":2}'],
    '[{"id": 1.0}, {"id": -0.0}]': ['{"id":1.0}', '{"id":-0.0}'],
    f'{{"items": [{{"id": {"9" * 50}}}]}}': [f'{{"id":{"9" * 50}}}'],
    r'["{}", "{}", {}]': ["{}"],
}


def test_preserves_values_that_variant_parsing_would_alter(spark):
    rows = [
        {"file_path": f"{n}.json", "content": text}
        for n, text in enumerate(EDGE_CASE_FILES)
    ]
    class_lists_df = captures.extract_class_lists(make_df(spark, CAPTURE_FILES, rows))
    assert values(class_lists_df, "items", order="file_path") == list(
        EDGE_CASE_FILES.values()
    )


@pytest.mark.parametrize("items", [captures.file_items, captures.class_items])
def test_variant_and_text_parsing_return_same_items(spark, monkeypatch, items):
    days_json = '{"z": {"date": 7, "classes": [{"n": 0.25}, 1]}, "m": [], "a": {"classes": [{}]}}'
    texts = [
        *TRUNCATED_TEXTS,
        days_json,
        '{"details": null, "a": {"classes": [{}]}}',
        '{"data": null}',
    ]
    rows = [
        {"file_path": f"{n}/gr-a.json", "content": text} for n, text in enumerate(texts)
    ]
    files_df = make_df(
        spark, CAPTURE_FILES, rows + generate_edge_case_tables()[CAPTURE_FILES]
    )

    def collect_items():
        item_rows = values(items(files_df), "file_path", "pos", "container", "raw")
        return {
            row[:-1]: json.loads(row[-1], parse_float=str, parse_int=str)
            for row in item_rows
        }

    variant_items = collect_items()
    monkeypatch.setattr(json_variant, "_UNUSUAL", "")
    assert variant_items == collect_items()


def test_typical_file_is_parsed_once(spark, test_data):
    files_df = read(spark, str(test_data / "sf0.01"), CAPTURE_FILES)
    assert physical_plan(captures.class_items(files_df)).count("parseJson") == 1
    is_parsed_as_variant = json_variant.is_parsed(json_variant.parse(F.col("content")))
    valid_count = captures.build_file_runs(files_df).where("is_valid").count()
    assert (
        captures.add_provenance(files_df).where(is_parsed_as_variant).count()
        > 0.8 * valid_count
    )
