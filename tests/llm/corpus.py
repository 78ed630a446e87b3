"""Helpers for building small, synthetic test corpora."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

_SYLLABLES = "ba ne ri to mu la se ki on ar".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "no break and\x1cother\x85spaces stay",
    "Éveil 呼吸 🔥 \U00010348 nul\x00 ÉVEIL",
    "\n\nedges\r\n\n",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(random: Random, count: int) -> str:
    """Generate ``count`` random pseudo-words with occasional capitalization and punctuation."""
    tokens = (
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(count)
    )
    cased_tokens = (
        word.capitalize() if random.random() < 0.1 else word for word in tokens
    )
    return " ".join(
        word + random.choice([""] * 12 + [",", "."]) for word in cased_tokens
    )


def junk(random: Random, count: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    tokens = prose(random, count).split()
    corrupted_texts = [
        " ".join(token + random.choice(["***", "$$$", "###"]) for token in tokens),
        " ".join(f"{token.upper()}!!" for token in tokens),
        " | ".join(tokens),
        " ".join(token for token in tokens[::8] for _ in range(8)),
    ]
    return random.choice(corrupted_texts)


def generate_labeled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and their quality labels. About a quarter of the texts are low quality."""
    random = Random(seed)
    labels = [int(random.random() > 0.25) for _ in range(count)]
    return [
        (prose if label else junk)(random, random.randint(16, 150)) for label in labels
    ], labels


def make_document_rows(texts: list[str | None], **columns: list) -> list[dict]:
    """Build document rows with sequential ids from 0. ``columns`` override the default values."""
    return [
        {
            "doc_id": id,
            "text": text,
            "lang": "en",
            "source": "a",
            "n_chars": len(text or ""),
        }
        | {name: values[id] for name, values in columns.items()}
        for id, text in enumerate(texts)
    ]


def make_documents_df(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, make_document_rows(texts, **columns))


def make_labels_df(spark: SparkSession, labels: list[int | None]) -> DataFrame:
    return make_df(
        spark,
        LABELS_SCHEMA,
        [{"doc_id": id, "quality": label} for id, label in enumerate(labels)],
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b")})


def read_sample_table(test_data, name: str) -> pa.Table:
    return pq.read_table(test_data / "sf0.01" / f"{name}.parquet")


def assert_same_multiset(actual: list, expected: list) -> None:
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", physical_plan(df)
    )
