"""Tests that skew-resistant operators match their naive single-task equivalents."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from slotlake.operators.components import find_connected_components
from slotlake.operators.duplicates import link_classes
from slotlake.operators.groups import (
    add_running_totals,
    salted_join,
    add_previous_values,
    exclude_keys,
)
from slotlake.tables import SILVER
from tests.support import (
    utc_time,
    make_df,
    physical_plan,
    get_operator_row_counts,
    make_silver_row,
    values,
)

SCHEMA = "id int, key string, weight int, scraped_at timestamp"


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    return [
        {
            "id": id,
            "key": rng.choice(["hot", "hot", "hot", None, f"cold {id % 90}"]),
            "weight": rng.choice([0, 0, 1, 3]),
            "scraped_at": utc_time("06-01 00:00") + timedelta(hours=id),
        }
        for id in range(400)
    ]


@pytest.mark.usefixtures("tiny_group_limit")
def test_running_totals_carry_over_between_ranges(spark, rows):
    totals_by_key = defaultdict(int)
    running_by_id = {}
    for row in reversed(rows):
        totals_by_key[row["key"]] += row["weight"]
        running_by_id[row["id"]] = totals_by_key[row["key"]]
    totals_df = add_running_totals(
        make_df(spark, SCHEMA, rows), ["key"], [F.desc("id")], F.col("weight")
    )
    expected = [(running_by_id[row["id"]], totals_by_key[row["key"]]) for row in rows]
    assert values(totals_df, "running", "total", order="id") == expected


def test_previous_values_cross_day_boundaries(spark, rows):
    last_id_by_key, expected = {}, []
    for row in rows:
        expected.append(last_id_by_key.get(row["key"]))
        last_id_by_key[row["key"]] = row["id"]
    lagged_df = add_previous_values(make_df(spark, SCHEMA, rows), ["key"], ["id"])
    assert values(lagged_df, "previous.id", order="id") == expected


@pytest.fixture
def skewed(cluster_like):
    """Return a DataFrame where half the keys are 0, a quarter are null and the rest are unique."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    return cluster_like.range(4000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_like, skewed, how):
    lookup_df = make_df(
        cluster_like, "key int", [{"key": key} for key in (0, 0, 1, 2, None)]
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert "_salt" in physical_plan(salted_df)
    assert sorted(values(salted_df, "id")) == sorted(
        values(skewed.join(lookup_df, "key", how), "id")
    )


def test_salted_join_replicates_only_hot_keys_in_proportion_to_size(
    cluster_like, skewed
):
    lookup_df = cluster_like.range(4000).toDF("key")
    joined_df = salted_join(skewed, lookup_df, ["key"], spread_by=["id"])
    assert len(joined_df.collect()) == 3000
    assert get_operator_row_counts(joined_df, "Generate") == [3999 + 4]

    unskewed_df = salted_join(lookup_df, lookup_df, ["key"], spread_by=["key"])
    assert "Generate" not in physical_plan(unskewed_df)


@pytest.mark.parametrize("threshold", ["-1", "1k"])
def test_exclude_keys_with_and_without_broadcast(cluster_like, rows, threshold):
    cluster_like.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    excluded_keys_df = make_df(cluster_like, "key string", [{"key": "hot"}])
    filtered_df = exclude_keys(
        make_df(cluster_like, SCHEMA, rows), excluded_keys_df, "key", spread_by=["id"]
    )
    assert ("Broadcast" in physical_plan(filtered_df)) == (threshold == "1k")
    assert sorted(values(filtered_df, "id")) == [
        row["id"] for row in rows if row["key"] != "hot"
    ]


def test_connected_components_of_long_chains_and_stars(spark):
    nodes = Random(0).sample(range(10_000), 300)
    chain, star = nodes[:200], nodes[200:]
    pairs = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star if node != max(star)),
    ]
    edges_df = make_df(
        spark, "high int, low int", [{"high": max(p), "low": min(p)} for p in pairs]
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert values(
        find_connected_components(edges_df), "high", "low", order="high"
    ) == sorted(expected)


def test_classes_are_linked_transitively(spark):
    attributes_by_id = {
        "f": ("Flow", "Kim", "Hall"),
        "b": (" flow", "KIM", "Loft"),
        "e": ("Flow", "Jo", "Loft"),
        "a": ("Barre", "Jo", "Loft"),
        "blank": ("Barre", " ", None),
        "blank too": ("Barre", " ", None),
    }
    rows = [
        make_silver_row(
            id,
            start_ts=utc_time("06-01 09:00"),
            class_name=name,
            instructor=instructor,
            location=location,
        )
        for id, (name, instructor, location) in attributes_by_id.items()
    ]
    rows += [{**rows[0], "class_id": f"undated {n}", "start_ts": None} for n in (1, 2)]
    linked_rows = values(
        link_classes(make_df(spark, SILVER, rows)), "class_id", "group_id", "group_size"
    )
    assert sorted(linked_rows) == sorted(
        (id, "a", 4) if len(id) == 1 else (id, id, 1)
        for id in (row["class_id"] for row in rows)
    )
