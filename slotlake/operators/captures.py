"""Parse JSON capture files (``file_path``, ``modified_at``, ``content``) into runs and items.

Every step operates on a single file's row, so reading captures needs no shuffle. Most files are
parsed once, as a variant. Files that are invalid or that a variant cannot represent losslessly
fall back to text parsing within the same scan.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions import json_text, json_variant
from slotlake.functions.binding import let
from slotlake.operators.frames import compute_once
from slotlake.operators.items import DETAILS_FIELD
from slotlake.sites import GRID, matches_source_prefix

IMPORT_GIT_SHA = "migration"

# Top-level keys that may hold a file's item list, in order of precedence.
ITEM_LIST_KEYS = ("data", "items", "results", "classes")

# Grid sites abbreviate their prefix in file names.
GRID_FILE_PREFIX = "gr-"

_WHOLE = json_text.StrictJsonParser()
_GRID_DAYS_SCHEMA = "map<string, struct<date: string, classes: array<string>>>"
_FILENAME_TIMESTAMP_PATTERN = r"(?<=_)(?!0000)[0-9]{8}_[0-9]{6}(?=\.json\z)"


def add_provenance(files: DataFrame) -> DataFrame:
    """Filter to ``.json`` files and add capture metadata parsed from their names.

    Names have the form ``<source>_<yyyyMMdd>_<HHmmss>.json``. Without a valid timestamp, the
    capture time falls back to the file's modification time. ``run_id`` is a hash of the path, so
    re-imports can be detected.
    """
    file_name = F.substring_index("file_path", "/", -1)
    prefix = F.lower(F.substring_index(file_name, "_", 1))
    timestamp_text = F.regexp_substr(file_name, F.lit(_FILENAME_TIMESTAMP_PATTERN))
    file_name_ts = F.try_to_timestamp(timestamp_text, F.lit("yyyyMMdd_HHmmss"))
    return files.where(F.col("file_path").endswith(".json")).withColumns(
        {
            "file_name": file_name,
            "source": F.regexp_replace(prefix, rf"\A{GRID_FILE_PREFIX}", GRID.prefix),
            "scraped_at": F.coalesce(file_name_ts, "modified_at"),
            "time_from": F.when(file_name_ts.isNull(), "modified").otherwise("name"),
            "run_id": F.concat(
                F.lit("file:"), F.substring(F.sha2("file_path", 256), 1, 32)
            ),
        }
    )


def build_file_runs(
    files: DataFrame, git_sha: str | None = IMPORT_GIT_SHA
) -> DataFrame:
    """Return one run per ``.json`` file with an ``is_valid`` flag, even if it has no items."""
    is_valid = _WHOLE.is_valid(_WHOLE.parse(F.col("content")))
    run_columns = {"is_valid": is_valid, "git_sha": F.lit(git_sha).cast("string")}
    return add_provenance(files).withColumns(run_columns).drop("content", "modified_at")


def _parse_item_list(files: DataFrame, unnest_grids: bool) -> DataFrame:
    """Replace ``content`` with ``is_valid``, ``items`` as JSON strings, and their ``container``."""
    with_variant = add_provenance(files).withColumn(
        "_variant", json_variant.parse(F.col("content"))
    )
    fast_path = compute_once(
        with_variant, "_usual", _parse_items_from_variant(unnest_grids)
    ).drop("_variant")
    is_fast_path = F.col("_usual").isNotNull()
    with_fallback = _parse_items_from_text(
        fast_path, F.when(~is_fast_path, F.col("content"))
    )
    if unnest_grids:
        with_fallback = _parse_grid_classes_from_text(with_fallback)
    columns = {
        name: F.coalesce(F.col("_usual")[name], name) for name in ("container", "items")
    }
    columns["is_valid"] = is_fast_path | F.col("is_valid")
    return with_fallback.withColumns(columns).drop("content", "_usual")


@cache
def _parse_items_from_variant(unnest_grids: bool) -> Column:
    """Return a struct of ``container`` and ``items``, or null if the file needs text parsing."""
    content = F.col("content")
    variant = F.col("_variant")
    may_be_grid = matches_source_prefix(GRID) & F.lit(unnest_grids)

    def build_result(container: str, items: Column) -> Column:
        return F.struct(F.lit(container).alias("container"), items.alias("items"))

    def extract_list(container: str, path: str) -> Column:
        def keep_objects(elements: Column) -> Column:
            objects = json_variant.filter_objects(elements)
            return F.when(elements.isNotNull(), build_result(container, objects))

        return let(json_variant.part(variant, path, "array<string>"), keep_objects)

    def unnest_grid(days: Column) -> Column:
        def extract_day_classes(label: Column) -> Column:
            objects = F.ifnull(
                json_variant.filter_objects(days[label]["classes"]), F.array()
            )
            return _add_day_fields(label, days[label]["date"], objects)

        # A variant sorts object keys, so take the day order from the original text.
        unnested = F.flatten(
            F.transform(F.json_object_keys(content), extract_day_classes)
        )
        return F.when(~F.map_contains_key(days, DETAILS_FIELD), unnested)

    def select_result(list_result: Column) -> Column:
        grid_items = F.when(
            may_be_grid,
            let(json_variant.part(variant, "", _GRID_DAYS_SCHEMA), unnest_grid),
        )
        single_item = F.array(json_variant.part(variant, "", "string"))
        # Only text parsing can recover the day order of a grid that is wrapped in a list.
        needs_fallback = may_be_grid & (F.array_size(list_result["items"]) == 1)
        object_result = build_result("object", F.coalesce(grid_items, single_item))
        return F.when(list_result.isNull(), object_result).when(
            ~needs_fallback, list_result
        )

    first_list = F.coalesce(
        extract_list("list", ""),
        *(extract_list(key, f".{key}") for key in ITEM_LIST_KEYS),
    )
    return F.when(json_variant.is_parsed(variant), let(first_list, select_result))


def _parse_items_from_text(files: DataFrame, text: Column) -> DataFrame:
    parsed = files.withColumn("_parsed", _WHOLE.parse(text))
    document = F.col("_document")
    root_value = F.when(text.rlike(r"\A\s*[\[{]"), _WHOLE.value(F.col("_parsed")))
    is_list = document.startswith("[")
    with_shape = compute_once(
        compute_once(parsed, "_document", root_value),
        "_shape",
        F.when(~is_list, json_text.members(json_text.mask_string_brackets(document))),
    )
    container = F.coalesce(
        F.when(is_list, "list"),
        *(F.when(F.col("_shape")[key].startswith("["), key) for key in ITEM_LIST_KEYS),
        F.lit("object"),
    )
    item_list = (
        F.when(is_list, document)
        .when(
            F.col("container") == "object", F.concat(F.lit("["), document, F.lit("]"))
        )
        .otherwise(json_text.members(document)[F.col("container")])
    )
    columns = {"is_valid": _WHOLE.is_valid(F.col("_parsed")), "container": container}
    with_list = compute_once(with_shape.withColumns(columns), "_list", item_list)
    return compute_once(
        with_list, "items", json_text.extract_object_elements(F.col("_list"))
    ).drop("_parsed", "_document", "_shape", "_list")


def _parse_grid_classes_from_text(parsed_files: DataFrame) -> DataFrame:
    def extract_day_classes(entry: Column, masked_day: Column) -> Column:
        day = json_text.members(entry["value"])
        has_classes = json_text.members(masked_day)["classes"].startswith("[")
        objects = F.when(has_classes, json_text.extract_object_elements(day["classes"]))
        return _add_day_fields(entry["key"], day["date"], objects.otherwise(F.array()))

    single_item = F.when(
        matches_source_prefix(GRID) & (F.array_size("items") == 1), F.get("items", 0)
    )
    masked_days = F.map_values(
        json_text.members(json_text.mask_string_brackets(single_item))
    )
    classes = F.flatten(
        F.zip_with(F.map_entries("_members"), masked_days, extract_day_classes)
    )
    items = F.when(~F.map_contains_key("_members", DETAILS_FIELD), classes).otherwise(
        F.col("items")
    )
    with_members = compute_once(
        parsed_files, "_members", json_text.members(single_item)
    )
    return with_members.withColumn("items", items).drop("_members")


def _add_day_fields(label: Column, date: Column, classes: Column) -> Column:
    """Add a grid day's ``week_day`` and ``date`` fields to each of its classes."""
    day_json = F.to_json(
        F.struct(label.alias("week_day"), F.ifnull(date, F.lit("")).alias("date"))
    )
    return let(
        day_json,
        lambda fields: F.transform(
            classes, lambda item: json_text.merge_objects(item, fields)
        ),
    )


def explode_items(parsed_files: DataFrame) -> DataFrame:
    """Explode ``items`` into rows with the JSON string in ``raw`` and its index in ``pos``."""
    return parsed_files.select("*", F.posexplode("items").alias("pos", "raw")).drop(
        "items"
    )


def file_items(files: DataFrame) -> DataFrame:
    """Return one row per item in each file.

    A file holds a list of items, an object that wraps such a list, or a single item. Invalid files,
    scalars and list elements that are not objects produce no rows.
    """
    return explode_items(_parse_item_list(files, unnest_grids=False))


def class_items(files: DataFrame) -> DataFrame:
    """Like :func:`file_items`, but with each week grid unnested into one item per class."""
    return explode_items(extract_class_lists(files))


def extract_class_lists(files: DataFrame) -> DataFrame:
    """Return one row per ``.json`` file, with ``is_valid`` and its classes in nullable ``items``.

    A grid site's file is a week grid if its only item has no ``details``. That item maps day
    labels to ``{"date": ..., "classes": [...]}``. Each class gets ``week_day`` and ``date`` fields.
    """
    return _parse_item_list(files, unnest_grids=True)
