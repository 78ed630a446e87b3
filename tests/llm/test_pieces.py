"""Tests that token IDs and decoded text match the SentencePiece library."""

import struct
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from slotlake.llm import queries
from slotlake.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from slotlake.llm.pieces import Tokenizer, decode, encode
from slotlake.llm.suffix_array import find_occurrences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import physical_plan, collect_records, values

DETERMINISTIC_SETTINGS = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def tokenizer(model):
    return Tokenizer(model)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


def make_tokenizer_model(algorithm, pieces, piece_type=NORMAL, marks=()):
    """Build a serialized model without byte tokens, whose scores sum without rounding or ties."""

    def encode_field(field_number, data):
        return bytes([8 * field_number + 2, len(data)]) + data

    def encode_piece(piece, score, piece_type):
        payload = encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        return encode_field(1, payload + bytes([0x18, piece_type]))

    scores = (-n / 4096 for n in Random(0).sample(range(4096, 40_000), len(pieces)))
    entries = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(p, s, piece_type) for p, s in zip(pieces, scores)),
    ]
    entries += [encode_piece(symbol, 0, USER_DEFINED) for symbol in marks]
    return b"".join(
        [
            *entries,
            encode_field(2, bytes([0x18, algorithm])),
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


@DETERMINISTIC_SETTINGS
@given(
    text=st.lists(st.integers(1, 3), max_size=80),
    pattern=st.lists(st.integers(1, 4), min_size=1, max_size=9),
)
def test_suffix_array_finds_every_occurrence(text, pattern):
    patterns = [pattern[:size] for size in range(1, len(pattern) + 1)]
    padded_patterns = np.array(
        [prefix + [0] * (40 - len(prefix)) for prefix in patterns]
    )
    matches = zip(
        *(
            array.tolist()
            for array in find_occurrences(np.array(text, np.uint32), padded_patterns)
        )
    )
    assert sorted(matches) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, prefix in enumerate(patterns)
        if text[start : start + len(prefix)] == prefix
    ]


@DETERMINISTIC_SETTINGS
@given(texts=st.lists(st.text() | st.text(" \n▁aeinst=-é梦", max_size=60), max_size=20))
def test_encode_matches_sentencepiece_for_arbitrary_text(tokenizer, library, texts):
    assert tokenizer.encode(texts).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_for_repeated_chars_and_concatenated_pieces(
    model, tokenizer, library
):
    rng = Random(0)
    texts = [symbol * count for symbol in " -=a*\t" for count in range(1, 70)]
    texts += ["".join(rng.choices(model.pieces, k=4)) for _ in range(5000)]
    assert tokenizer.encode(texts).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_for_arbitrary_ids(tokenizer, library):
    rng = Random(0)
    sequences = [
        rng.choices(range(limit), k=n % 7)
        for limit in (300, 32_000)
        for n in range(3000)
    ]
    sequences += [[3 + 0xC3, 1, 3 + 0xA9], [1, 28705, 28705, 2], [3 + 0x20, 264]]
    expected = [library.decode(ids) if ids else "" for ids in sequences]
    assert tokenizer.decode(pa.array(sequences)) == expected


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("across_words", [[], ["b▁", "b▁a"]])
def test_models_without_byte_tokens_match_sentencepiece(algorithm, across_words):
    pieces = "▁ a b c ab bc ca ▁a ▁ab abc aa aaa cab ▁c".split() + across_words
    serialized = make_tokenizer_model(algorithm, pieces)
    library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    tokenizer = Tokenizer(PieceModel.parse(serialized))
    rng = Random(0)
    texts = ["".join(rng.choices("aaabbc  xy", k=n % 25)) for n in range(2000)]
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == library.encode(texts)
    assert tokenizer.decode(ids) == [
        library.decode(row_ids) if row_ids else "" for row_ids in ids.to_pylist()
    ]


def test_user_defined_pieces_are_not_split_and_match_sentencepiece():
    user_symbols = ["<t>", "<t>a", "\n", "\n\n", "bb", "cbc", "▁é", "梦*"]
    serialized = make_tokenizer_model(
        BPE, "▁ a b c < ab bc ca ▁a ▁ab abc aa a<".split(), marks=user_symbols
    )
    library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    tokenizer = Tokenizer(PieceModel.parse(serialized))
    rng = Random(0)
    fragments = [*"aabbc  \n<>é梦*", "<t>", "<t"]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(3000)]
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == library.encode(texts)
    assert set(library.piece_to_id(user_symbols)) <= set(ids.flatten().to_pylist())
    assert tokenizer.decode(ids) == [
        library.decode(row_ids) if row_ids else "" for row_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize(
    ("algorithm", "kind"), [(3, NORMAL), (UNIGRAM, USER_DEFINED), (BPE, UNUSED)]
)
def test_rejects_unsupported_models(algorithm, kind):
    with pytest.raises(ValueError, match="supported"):
        PieceModel.parse(make_tokenizer_model(algorithm, ["a"], kind))


def test_sample_documents_match_sentencepiece(spark, test_data, library):
    texts = (
        read_sample_table(test_data, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    encoded_df = queries.encoded_documents(spark, str(test_data / "sf0.01"))
    actual = values(encoded_df, "token_ids", "n_tokens", "round_trips", order="doc_id")
    assert actual == [(ids, len(ids), True) for ids in library.encode(texts)]


def test_edge_case_rows_round_trip_without_shuffle(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200_000,
        "word " * 900_000,
        "<s>",
        "<s>",
        "own▁mark",
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[None] * 99), "token_ids", "_measures"
    )
    encoded_df = encode(docs_df, model, verify=True).withColumn(
        "again", decode("token_ids", model)
    )
    assert "Exchange" not in physical_plan(encoded_df)
    rows = collect_records(encoded_df)
    assert [row["token_ids"] for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert [row["again"] for row in rows] == [text or "" for text in texts[:-1]] + [
        "own mark"
    ]
    assert [row["round_trips"] for row in rows] == [True] * (len(texts) - 1) + [False]
    assert {row["_measures"] for row in rows} == {"mine"}
    assert encode(make_documents_df(spark, []), model).isEmpty()


def test_decode_handles_null_empty_and_out_of_range_ids(tokenizer):
    assert tokenizer.decode(pa.array([None, [], [None, -1, 10**6]])) == [
        None,
        "",
        " ⁇ " * 3,
    ]
