"""Tests that each pipeline stage's changes propagate to the input of the next stage."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from slotlake.session import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    assert_native_plan,
    make_document_rows,
    make_documents_df,
    generate_labeled_texts,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import make_arrow_table, collect_records, values


def write_corpus(data_dir, texts, quality_labels):
    label_rows = [
        {"doc_id": doc_id, "quality": label}
        for doc_id, label in enumerate(quality_labels)
    ]
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, label_rows), data_dir / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, make_document_rows(texts)),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


def test_each_stage_handles_injected_duplicates_and_edge_case_rows(spark, tmp_path):
    texts, quality_labels = generate_labeled_texts(0, 120)
    original, passage, first, second, null_id_text = (
        prose(Random(n), 200) for n in range(100, 105)
    )
    injected_texts = {
        120: original,
        121: original,
        122: f"{original} more",
        123: f"{first}\n{passage}",
        124: f"{passage}\n{second}",
        125: None,
        126: " ",
        127: prose(Random(7), 30_000),
    }
    ids = [*range(128), 123, None]
    texts += [*injected_texts.values(), injected_texts[123], null_id_text]
    docs_df = make_documents_df(
        spark, texts, doc_id=ids, source=["a", "b", None] * 50, lang=[None] * 150
    )
    docs_df = add_conflicting_columns(
        docs_df, "deleted_lines", "Shard", "kept", "component_id", "size", "n_tokens"
    )
    data_dir = write_corpus(tmp_path, texts, quality_labels)
    input_dtypes = docs_df.dtypes
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(collect_records(docs_df))
        assert {(row["deleted_lines"], row["Shard"]) for row in stage_outputs[-1]} == {
            ("mine", "mine")
        }
    filtered, cleaned, deduped, mixed, encoded = (
        Counter(r["doc_id"] for r in rows) for rows in stage_outputs
    )

    assert Counter(ids) - filtered == Counter(
        [125, 126, *(i for i in range(120) if not quality_labels[i])]
    )
    assert filtered - cleaned == {121: 1}
    [shortened_row] = (row for row in stage_outputs[1] if row["doc_id"] == 124)
    assert (shortened_row["text"], shortened_row["n_chars"]) == (second, len(second))
    assert cleaned - deduped == {122: 1, 123: 1}
    assert set(mixed) <= set(deduped) and max(mixed.values()) == 2
    words_before_mix, words_after_mix = (
        sum(len(words(row["text"])) for row in rows) for rows in stage_outputs[2:4]
    )
    assert abs(words_after_mix - 1.5 * words_before_mix) <= 15_500
    assert encoded == mixed and all(
        row["round_trips"] and row["token_ids"] for row in stage_outputs[4]
    )
    assert {row["input_n_tokens"] for row in stage_outputs[4]} == {"mine"}


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_drops_near_duplicates_entirely_but_keeps_quoting_documents(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    lines = [prose(Random(n), 60) for n in range(13)]

    def build_text(line_numbers, *edited_lines):
        return "\n".join(
            f"new {lines[n]}" if n in edited_lines else lines[n] for n in line_numbers
        )

    texts = [
        build_text(range(10)),
        build_text(range(10), 4),
        build_text(range(10), *range(1, 10)),
    ]
    texts += [
        build_text([0, 1, 2, 3, 4, 10]),
        build_text([11, 12]),
        build_text([11, 12], 12),
        None,
    ]
    deduped_df = corpus_pipeline.delete_repeated_lines(
        spark, make_documents_df(spark, texts), str(tmp_path)
    )
    assert dict(values(deduped_df, "doc_id", "text")) == {
        0: texts[0],
        3: lines[10],
        4: texts[4],
    }
    assert_native_plan(deduped_df)


def test_missing_tokenizer_raises_before_any_stage_runs(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "a folder that is never read")


def test_keeps_only_first_occurrence_of_short_boilerplate(spark, tmp_path):
    docs_df = make_documents_df(spark, [f"Menu\nown {n}" for n in range(10)])
    deduped_rows = collect_records(
        corpus_pipeline.delete_repeated_lines(spark, docs_df, str(tmp_path))
    )
    assert {row["text"] for row in deduped_rows} == {
        "Menu\nown 0",
        *(f"own {n}" for n in range(1, 10)),
    }


def test_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert encoded_df.isEmpty() and "token_ids" in encoded_df.columns
