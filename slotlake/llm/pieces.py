"""SentencePiece encoding and decoding using suffix-array matching.

For each batch of texts, the encoder

1. concatenates the batch's distinct words, skipping those already in the task's cache,
2. builds their suffix array and binary-searches it for every piece's range of matches,
3. sorts the resulting lattice edges by position, and
4. relaxes the edges in that order, recording the last piece of the best path to each position.

For a unigram model, the best path is the one with the highest score. BPE scores are merge
priorities and are not additive. Instead, there is exactly one path in which every pair of adjacent
pieces is reproduced by running BPE on the pair's characters, and it equals the result of running
BPE on the whole text. In both cases the ids match the SentencePiece library, which is used here
only for normalisation.

A BPE model's user-defined pieces, such as chat turn markers, are treated as separate words.
Overlapping matches are resolved leftmost-longest.
"""

from __future__ import annotations

import codecs
import math
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.llm.batches import (
    to_list_array,
    to_code_points,
    group_sums,
    counts_to_offsets,
    concat_ranges,
    stable_argsort,
    with_text_metrics,
)
from slotlake.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from slotlake.llm.suffix_array import find_occurrences

# Larger batches have fewer distinct words per byte but use more memory.
BATCH_BYTES = 2**20

_MAX_CACHED_IDS = 5_000_000
_MAX_CACHED_PAIRS = 500_000
_UNKNOWN_PENALTY = 10.0

_INVALID_UTF8_BYTE = b"\xff"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# Placeholder for control tokens during decoding, so byte tokens on either side are not combined.
_CONTROL_SENTINEL = uuid.uuid4().hex

# Edge (starts, ends, ids) arrays, grouped into levels that depend only on earlier levels.
EdgeLevels = Iterator[tuple[np.ndarray, ...]]


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize each row's full ``text`` and add ``token_ids`` and ``n_tokens`` columns.

    With ``verify``, also add ``round_trips``, which is true if decoding reproduces the text. It is
    false if normalisation changes the text, the model cannot represent a character, or the text
    contains the space marker U+2581.

    The new columns overwrite any with the same name and depend only on the text. Null text is
    treated as empty and has no tokens. No BOS or EOS token is added. No shuffle is required.
    """
    tokenizer = Tokenizer(model)

    def encode_batch(texts: pa.Array) -> dict:
        strings = texts.fill_null("").to_pylist()
        ids = tokenizer.encode(strings)
        columns = {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        }
        if verify:
            columns["round_trips"] = [
                a == b for a, b in zip(tokenizer.decode(ids), strings)
            ]
        return columns

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trips boolean" if verify else ""
    )
    return with_text_metrics(docs, "text", encode_batch, schema, BATCH_BYTES)


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Returns null for null input.

    Control tokens are dropped. Null and out-of-vocabulary ids decode as the unknown token, and
    each byte token that is not part of a valid UTF-8 character decodes as U+FFFD.
    """
    tokenizer = Tokenizer(model)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.array(tokenizer.decode(ids), pa.string())

    return F.arrow_udf(decode_batch, "string")(token_ids)


class Tokenizer:
    """Batch encoder and decoder for one model, with per-task lookup tables and caches."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._unknown = model.kinds.index(UNKNOWN)
        entries = list(zip(model.pieces, model.kinds))
        self._texts = [piece if kind == NORMAL else "" for piece, kind in entries]
        self._priorities = {
            text: score for text, score in zip(self._texts, model.scores) if text
        }
        # Sorted cache of piece pairs. Each entry is 2 * pair index, plus 1 if they can be adjacent.
        self._verdicts = np.array([2**62])
        self._normalizer = sentencepiece.SentencePieceProcessor(
            model_proto=model.serialized
        )

        lengths = np.array([len(text) for text in self._texts], np.int32)
        self._patterns = np.zeros((len(lengths), lengths.max()), np.uint32)
        self._patterns[np.arange(lengths.max()) < lengths[:, None]] = (
            to_code_points(self._texts) + 1
        )
        self._lengths = np.maximum(lengths, 1)

        vocab_bytes = np.frombuffer(
            _INVALID_UTF8_BYTE.join(text.encode() for text in self._texts), np.uint8
        )
        self._may_touch = np.zeros((256, 256), bool)
        self._may_touch[vocab_bytes[:-1], vocab_bytes[1:]] = self._may_touch[
            :, _CONTINUATION_BYTES
        ] = True

        self._marks = {
            text: id for id, (text, kind) in enumerate(entries) if kind == USER_DEFINED
        }
        longest_first = sorted(map(str.encode, self._marks), key=len, reverse=True)
        self._any_mark = re.compile(b"|".join(map(re.escape, longest_first)))
        self._forget_words()

        byte_piece_ids = {
            piece: id for id, (piece, kind) in enumerate(entries) if kind == BYTE
        }
        self._byte_ids = np.array(
            [byte_piece_ids[name] for name in sorted(byte_piece_ids)], np.int32
        )
        self._surfaces = pa.array(
            [self._surface(*entry) for entry in entries], pa.large_binary()
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Return the token ids of each text as an Arrow list array."""
        if len(self._known_words) + len(self._known_ids) > _MAX_CACHED_IDS:
            self._forget_words()
        words, word_counts = self._words(texts)
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids, counts = self._encode_words(dict_encoded.dictionary[num_cached:])
        self._known_words = dict_encoded.dictionary
        self._known_ids = ids = np.concatenate([self._known_ids, ids])
        self._known_counts = counts = np.concatenate([self._known_counts, counts])

        word_indices = dict_encoded.indices.to_numpy()[num_cached:]
        ids = ids[
            concat_ranges(counts_to_offsets(counts)[word_indices], counts[word_indices])
        ]
        return to_list_array(
            *self._merge_unknown(ids, group_sums(counts[word_indices], word_counts))
        )

    def decode(self, ids: pa.Array) -> list[str | None]:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._texts)), flat_ids, self._unknown
        )
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(flat_ids))
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()

        codecs.register_error(
            "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
        )
        texts = []
        for data, start, end, is_valid in zip(
            joined, offsets, offsets[1:], ids.is_valid()
        ):
            text = data.decode(errors="replace_each_byte").replace(
                _CONTROL_SENTINEL, ""
            )
            texts.append(
                text[self._added_spaces(flat_ids[start:end]) :]
                if is_valid.as_py()
                else None
            )
        return texts

    def _forget_words(self) -> None:
        """Reset the word cache to the user-defined pieces, each of which encodes to its own id."""
        self._known_words = pa.array(list(self._marks), pa.large_string())
        self._known_ids = np.array(list(self._marks.values()), np.int32)
        self._known_counts = np.ones(len(self._marks), np.int64)

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning the words and the word count per text.

        A word boundary falls between any two characters whose bytes are never adjacent in a piece.
        """
        normalized = [self._normalizer.normalize(text).encode() for text in texts]
        text_offsets = counts_to_offsets(np.fromiter(map(len, normalized), np.int64))
        data = np.frombuffer(b"".join(normalized), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_touch[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        if self._marks:
            for text, offset in zip(normalized, text_offsets.tolist()):
                for match in self._any_mark.finditer(text):
                    start = offset + match.start()
                    end = offset + match.end()
                    is_boundary[start + 1 : end] = False
                    is_boundary[start] = is_boundary[end] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        return words, np.diff(word_offsets.searchsorted(text_offsets))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count per word."""
        code_points = to_code_points(words.to_numpy(zero_copy_only=False).tolist())
        word_offsets = counts_to_offsets(pc.utf8_length(words).to_numpy())
        starts, ids = self._edges(code_points, word_offsets)
        ends = starts + self._lengths[ids]

        # Every path passes through the positions that no edge spans, so these split the text into
        # independent segments that are relaxed together. Index 0 represents every segment's start.
        positions = np.arange(len(code_points) + 1, dtype=np.int32)
        max_ends = np.zeros_like(positions)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) <= positions
        depths = positions - np.maximum.accumulate(positions * is_boundary)
        levels = _group_edges_by_depth(
            depths[ends - 1], (positions * ~is_boundary)[starts], ends, ids
        )
        relax = (
            self._relax_merges if self._model.algorithm == BPE else self._relax_scores
        )
        last_ids = relax(levels, len(positions))

        is_end = np.zeros(len(positions), bool)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            is_end[cursors] = True
            cursors -= self._lengths[last_ids[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        ends = np.flatnonzero(is_end)
        ids, id_counts = self._spell_unknown(last_ids[ends], code_points[ends - 1])
        return ids, np.diff(
            counts_to_offsets(id_counts)[ends.searchsorted(word_offsets, side="right")]
        )

    def _edges(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each in-word piece match. OOV characters map to unknown."""
        starts, ids = find_occurrences(code_points + 1, self._patterns)
        lengths = self._lengths[ids]
        is_unknown = np.ones(len(code_points), bool)
        is_unknown[starts[lengths == 1]] = False
        word_ends = np.repeat(word_offsets[1:].astype(np.int32), np.diff(word_offsets))
        within_word = starts + lengths <= word_ends[starts]
        unknown_starts = np.flatnonzero(is_unknown)
        return (
            np.concatenate([starts[within_word], unknown_starts], dtype=np.int32),
            np.pad(
                ids[within_word],
                (0, len(unknown_starts)),
                constant_values=self._unknown,
            ),
        )

    def _relax_scores(self, levels: EdgeLevels, num_positions: int) -> np.ndarray:
        """Run Viterbi to find the best path's last piece per position. Ties go to the longest."""
        scores = np.array(self._model.scores)
        scores[self._unknown] = min(self._priorities.values()) - _UNKNOWN_PENALTY
        last_ids, max_lengths = np.zeros((2, num_positions), np.int32)
        best_scores = np.full(num_positions, -math.inf)
        best_scores[0] = 0
        for starts, ends, ids in levels:
            path_scores = best_scores[starts] + scores[ids]
            np.maximum.at(best_scores, ends, path_scores)
            lengths = self._lengths[ids] * (path_scores == best_scores[ends])
            np.maximum.at(max_lengths, ends, lengths)
            is_best = lengths == max_lengths[ends]
            last_ids[ends[is_best]] = ids[is_best]
        return last_ids

    def _relax_merges(self, levels: EdgeLevels, num_positions: int) -> np.ndarray:
        """Find the unique piece ending at each position that can follow its predecessor in BPE."""
        if len(self._verdicts) > _MAX_CACHED_PAIRS:
            self._verdicts = self._verdicts[-1:]
        last_ids = np.full(num_positions, -1, np.int32)
        last_ids[0] = self._unknown
        for starts, ends, ids in levels:
            pair_keys = 2 * (ids * np.int64(len(self._texts)) + last_ids[starts])
            cache_status = (
                self._verdicts[self._verdicts.searchsorted(pair_keys)] - pair_keys
            )
            last_ids[ends[cache_status == 1]] = ids[cache_status == 1]
            if len(
                cache_misses := np.flatnonzero(
                    (cache_status > 1) & (last_ids[ends] < 0)
                )
            ):
                valid_edges = cache_misses[self._judge(pair_keys[cache_misses])]
                last_ids[ends[valid_edges]] = ids[valid_edges]
        return last_ids

    def _judge(self, pair_keys: np.ndarray) -> np.ndarray:
        """Check whether each pair of pieces can be adjacent, and cache the results."""
        pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
        right_ids, left_ids = (
            part.tolist() for part in np.divmod(pair_keys // 2, len(self._texts))
        )
        texts = self._texts
        is_valid = np.array(
            [self._survives(texts[a], texts[b]) for a, b in zip(left_ids, right_ids)]
        )
        self._verdicts = np.insert(
            self._verdicts, self._verdicts.searchsorted(pair_keys), pair_keys + is_valid
        )
        return is_valid[inverse]

    def _survives(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` reproduces these pieces. Either may be empty."""
        symbols = list(left + right)
        get_priority = self._priorities.get
        no_merge = -math.inf
        scores = [get_priority(a + b, no_merge) for a, b in zip(symbols, symbols[1:])]
        while scores and (best_score := max(scores)) > no_merge:
            index = scores.index(best_score)
            symbols[index : index + 2] = [merged := symbols[index] + symbols[index + 1]]
            del scores[index]
            if index:
                scores[index - 1] = get_priority(symbols[index - 1] + merged, no_merge)
            if index < len(scores):
                scores[index] = get_priority(merged + symbols[index + 1], no_merge)
        return symbols == [piece for piece in (left, right) if piece]

    def _spell_unknown(
        self, ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters. Return the ids and the count per input id."""
        id_counts = np.ones(len(ids), np.int64)
        is_unknown = ids == self._unknown
        if not len(self._byte_ids):
            return ids, id_counts
        unknown_chars = code_points[is_unknown]
        id_counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        expanded_ids = np.repeat(ids, id_counts)
        expanded_ids[np.repeat(is_unknown, id_counts)] = self._byte_ids[utf8_bytes]
        return expanded_ids, id_counts

    def _merge_unknown(
        self, ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens into one if the model has no byte fallback."""
        if len(self._byte_ids):
            return ids, counts
        keep_mask = (ids != self._unknown) | (np.roll(ids, 1) != self._unknown)
        keep_mask[counts_to_offsets(counts)[:-1][counts > 0]] = True
        return ids[keep_mask], group_sums(keep_mask, counts)

    def _surface(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        special_texts = {UNKNOWN: self._model.unknown_text, CONTROL: _CONTROL_SENTINEL}
        return special_texts.get(kind, piece.replace(SPACE_MARKER, " ")).encode()

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count leading spaces due to normalisation: one, or all bare ones if the model trims."""
        model, count = self._model, 0
        if model.adds_space or model.trims_spaces:
            for text in (model.pieces[id] for id in ids if model.kinds[id] != CONTROL):
                count += text.startswith(SPACE_MARKER)
                if text != SPACE_MARKER or not model.trims_spaces:
                    break
        return count


def _group_edges_by_depth(depths: np.ndarray, *edges: np.ndarray) -> EdgeLevels:
    """Yield edges grouped by their end position within their segment, in ascending order."""
    order = stable_argsort(depths)
    offsets = counts_to_offsets(np.bincount(depths)).tolist()
    edges = [values[order] for values in edges]
    for start, end in zip(offsets, offsets[1:]):
        yield tuple(values[start:end] for values in edges)
