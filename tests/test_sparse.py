"""A Bloom filter must lose no match, and keep nearly all other rows out of the shuffle."""

from collections import Counter

import pytest

from slotlake.operators.sparse import might_match, sparse_join
from slotlake.session import FILTER_SIZE_SETTING
from tests.support import physical_plan, get_operator_row_counts


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_it_equals_a_plain_join_and_shuffles_only_candidates(cluster_like, how):
    numbers = cluster_like.range
    table = numbers(20_000).selectExpr(
        "nullif(id div 2, 7) AS key", "id % 3 AS part", "id"
    )
    batch = numbers(-9, 300).selectExpr(
        "int(nullif(id, 5)) AS key", "1 AS part", "id AS n"
    )
    joined = sparse_join(table, batch, ["key", "part"], how)
    assert Counter(joined.collect()) == Counter(
        table.join(batch, ["key", "part"], how).collect()
    )
    assert "Broadcast" not in physical_plan(joined)
    assert (
        max(get_operator_row_counts(joined, "Exchange", "shuffleRecordsWritten")) <= 309
    )


@pytest.mark.parametrize(
    ("size", "most_passing"), [("1m", 0.0002), ("16k", 0.01), ("8", 1)]
)
def test_a_full_filter_lets_more_strangers_pass_but_loses_no_key(
    cluster_like, size, most_passing
):
    cluster_like.conf.set(FILTER_SIZE_SETTING, size)
    passing = cluster_like.range(208_192).where(
        might_match(cluster_like.range(8192), 8192)
    )
    assert passing.where("id < 8192").count() == 8192
    assert passing.where("id >= 8192").count() <= most_passing * 200_000


def test_an_empty_batch_shuffles_nothing(cluster_like):
    table = cluster_like.range(50)
    kept = sparse_join(table, table.where("id < 0"), ["id"], "left_anti")
    assert len(kept.collect()) == 50 and "Exchange" not in physical_plan(kept)
