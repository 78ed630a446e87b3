"""Compare the corpus queries with their reference SQL on sample and duplicate-heavy synthetic data."""

from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

from slotlake.llm import queries, sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    assert_same_multiset,
    make_document_rows,
    prose,
)
from tests.support import make_arrow_table, collect_records


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory):
    rng = Random(0)
    data_dir = tmp_path_factory.mktemp("copies")
    lines = ["", " ", *(prose(rng, count) for count in (1, 2, 3, 5, 20, 25, 60, 90))]
    random_texts = (
        "\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(150)
    )
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *random_texts]
    pages = [{"page_id": page_id, "html": text} for page_id, text in enumerate(texts)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, make_document_rows(texts)),
        data_dir / "documents.parquet",
    )
    pq.write_table(make_arrow_table(PAGES_SCHEMA, pages), data_dir / "pages.parquet")
    return data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archive_pages, sql.ARCHIVED_PAGES),
        (queries.deduplicated_lines, sql.DEDUPLICATED_LINES),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
    ],
    ids=["archived pages", "deduplicated lines", "similar documents"],
)
def test_query_matches_reference_sql(spark, test_data, copies_dir, query, statement):
    for data_dir in (copies_dir, test_data / "sf0.01"):
        with duckdb.connect() as connection:
            for table in ("documents", "pages"):
                connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                    table
                )
            expected = connection.sql(statement).to_arrow_table().to_pylist()
        assert_same_multiset(collect_records(query(spark, str(data_dir))), expected)
