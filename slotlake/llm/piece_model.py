"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

# The character that represents a space within pieces.
SPACE_MARKER = "\u2581"


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. ``pieces``, ``scores`` and ``kinds`` are indexed by token id."""

    serialized: bytes
    algorithm: int
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    unknown_text: str
    adds_space: bool
    trims_spaces: bool

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model from ``path``, or from the default model file in ``TOKENIZER_DIR``.

        The model is serialised with each job, so executors do not need a copy of the file.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL_FILE}"
            )
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        with open(path, "rb") as file:
            return cls.parse(file.read())

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialised model, rejecting any that the tokenizer would encode incorrectly."""
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model = cls(
            serialized=serialized,
            algorithm=trainer_spec.get(3, UNIGRAM),
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            unknown_text=trainer_spec.get(44, " \u2047 ".encode()).decode(),
            adds_space=bool(normalizer_spec.get(3, True)),
            trims_spaces=bool(normalizer_spec.get(4, True)),
        )
        has_trailing_spaces = trainer_spec.get(24)
        if model.algorithm not in (UNIGRAM, BPE) or has_trailing_spaces:
            raise ValueError(
                "Only unigram and BPE models with leading spaces are supported"
            )
        if UNUSED in model.kinds:
            raise ValueError("Unused pieces are not supported")
        if USER_DEFINED in model.kinds and model.algorithm != BPE:
            raise ValueError("User-defined pieces are supported only in BPE models")
        return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size
