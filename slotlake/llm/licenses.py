"""License notice detection by conditional compression.

A block of text that contains a notice compresses better with that notice as the dictionary. Each
block around a license keyword is therefore compressed with each template as a raw Zstandard
dictionary, and the templates are ranked by bytes saved. They are aligned with the block word by
word in rank order, and the matched words go to the first template with no significant differences.

Compression cannot distinguish "version 2" from "version 3", and the saving on a short notice is
within the noise. There is therefore no minimum saving: lower-ranked templates are still tried as
long as unmatched words remain.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.llm.batches import with_text_metrics
from slotlake.llm.license_templates import (
    BUILT_IN_TEMPLATES,
    LICENSE_LIST_PLACEHOLDER,
    LicenseTemplate,
)

# Every notice contains one of these keywords. Case-insensitive; must be valid in Python and RE2.
LICENSE_KEYWORD_PATTERN = r"licen[cs]|copyright|permission|redistribut|reserved|public\W+domain|\bcc\W+by\b|\bcc0\b"

# A difference in a number or in one of these words may change the meaning of a notice.
_SIGNIFICANT_WORDS = frozenset(
    """not no never non nor neither without except only all some commercial noncommercial nc nd sa
    noderivatives sharealike lesser affero mit isc bsd apache mozilla gnu gpl lgpl agpl mpl cc cc0
    under reserved""".split()
)
_NEGATION = re.compile(
    r"(?:\bnot|\bnever|\bno longer|n't)(?: \w+){0,2} $", re.IGNORECASE
)

_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+")

# Match the first and subsequent licenses of an SPDX expression, each with an optional exception.
_SPDX_ID = r"[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?"
_SPDX_LICENSE = rf"({_SPDX_ID})(?:[ \t]+(?-i:WITH)[ \t]+({_SPDX_ID}))?"
_SPDX_FIRST = re.compile(rf"[ \t]*:[ \t(]*{_SPDX_LICENSE}", re.IGNORECASE)
_SPDX_CONTINUATION = re.compile(
    rf"[ \t)]+(?-i:AND|OR)[ \t(]+{_SPDX_LICENSE}", re.IGNORECASE
)

# Lower levels parse greedily, which makes the saving on a short notice erratic.
_COMPRESSION_LEVEL = 12
# Extra words of context on each side of a block, beyond what an unmodified notice needs.
_MARGIN = 4

_NOTICES_SCHEMA = """notices array<struct<license_id: string, start: int, end: int, saved_bytes: int,
    similarity: double, verdict: string, missing: array<string>, added: array<string>>>"""


@dataclass(frozen=True)
class LicenseNotice:
    """A notice found at code points ``[start, end)``, with its word diff against the template.

    The ``verdict`` is ``exact`` if there are no differences, ``variant`` if they are insignificant,
    and ``doubtful`` if a number or significant word differs or the notice is negated.
    """

    license_id: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    verdict: str
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BUILT_IN_TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Scan the full ``text`` of each row and add ``notices`` and ``licenses`` columns.

    ``notices`` holds each :class:`LicenseNotice` in text order. ``licenses`` holds the sorted ids
    of those that are not doubtful. Both replace columns of the same name, depend only on the text,
    and are empty if it is null or empty. Case, punctuation and line breaks do not count as
    differences. Ties in bytes saved are broken by template order. An SPDX tag produces one notice
    for each complete identifier in its expression.
    """
    scanner = LicenseScanner(templates, keyword_pattern, min_similarity)

    def scan_batch(texts: pa.Array) -> dict:
        keyword_mask = pc.match_substring_regex(
            texts, keyword_pattern, ignore_case=True
        ).to_pylist()
        results = (
            scanner.scan(text.as_py()) if has_keyword else []
            for text, has_keyword in zip(texts, keyword_mask)
        )
        return {
            "notices": [[vars(notice) for notice in notices] for notices in results]
        }

    confirmed = F.filter("notices", lambda notice: notice["verdict"] != "doubtful")
    licenses = F.sort_array(F.array_distinct(confirmed["license_id"]))
    return with_text_metrics(docs, "text", scan_batch, _NOTICES_SCHEMA).withColumn(
        "licenses", licenses
    )


@dataclass(frozen=True)
class _TemplateMatch:
    """An alignment of a template with the word range ``[first, end)``."""

    template: int
    saved_bytes: int
    first: int
    end: int
    edits: int
    missing: list[str]
    added: list[str]

    @property
    def is_confirmed(self) -> bool:
        """Whether the match differs from the template in no number or significant word."""
        diff_words = self.missing + self.added
        return not any(
            word in _SIGNIFICANT_WORDS or word[0].isdigit() for word in diff_words
        )


class LicenseScanner:
    """Finds license notices in one text at a time."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keyword_pattern: str,
        min_similarity: float,
    ) -> None:
        self._ids = [template.license_id for template in templates]
        self._spellings = {license_id.lower(): license_id for license_id in self._ids}
        self._words = [_WORD.findall(template.text.lower()) for template in templates]
        self._cue = re.compile(keyword_pattern, re.IGNORECASE)
        self._allowed = [
            int(len(words) * (1 - min_similarity) + 1e-9) for words in self._words
        ]
        self._reach = _MARGIN + max(map(self._farthest_from_cue, templates))
        self._longest = 2 * max(map(len, self._words))
        self._compressors: list[zstandard.ZstdCompressor] = []

    def scan(self, text: str) -> list[LicenseNotice]:
        """Return the notices in ``text``. Words with no confirmed match may get a doubtful one."""
        spans = [word.span() for word in _WORD.finditer(text)]
        ranking = []
        for start, end in self._blocks(self._cue_positions(text, spans), len(spans)):
            block = [text[left:right].lower() for left, right in spans[start:end]]
            ranking += [
                (template_idx, saved_bytes, block, start)
                for template_idx, saved_bytes in self.rank(block)
            ]
        ranking.sort(key=lambda entry: -entry[1])

        notices = []
        unconfirmed = []
        is_matched = np.zeros(len(spans), bool)

        def accept_if_disjoint(match: _TemplateMatch) -> None:
            if not is_matched[match.first : match.end].any():
                is_matched[match.first : match.end] = True
                notices.extend(self._named(self._notice(match, text, spans), text))

        for template_idx, saved_bytes, block, start in ranking:
            unmatched_words = compress(block, ~is_matched[start : start + len(block)])
            if self._may_hold(set(unmatched_words), template_idx):
                for match in sorted(
                    self._align(template_idx, saved_bytes, block, start),
                    key=_match_sort_key,
                ):
                    (accept_if_disjoint if match.is_confirmed else unconfirmed.append)(
                        match
                    )
        for match in unconfirmed:
            accept_if_disjoint(match)
        return list(_drop_nested_notices(notices))

    def rank(self, words: list[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) for a block's candidates, largest saving first.

        A template is skipped only if more of its words are absent than edits are allowed.
        """
        if not self._compressors:
            # Compressors cannot be pickled, so each task creates its own lazily.
            self._plain = _compressor(None)
            self._compressors = [
                _compressor(_encode_words(template_words))
                for template_words in self._words
            ]
        block = _encode_words(words)
        block_words = set(words)
        baseline_size = len(self._plain.compress(block))
        candidates = [
            (template_idx, baseline_size - len(compressor.compress(block)))
            for template_idx, compressor in enumerate(self._compressors)
            if self._may_hold(block_words, template_idx)
        ]
        return sorted(candidates, key=lambda candidate: -candidate[1])

    def _may_hold(self, block_words: set[str], template_idx: int) -> bool:
        return (
            sum(word not in block_words for word in self._words[template_idx])
            <= self._allowed[template_idx]
        )

    def _cue_positions(self, text: str, spans: list[tuple[int, int]]) -> list[int]:
        ends = [end for _, end in spans]
        return [
            bisect_right(ends, keyword.start()) for keyword in self._cue.finditer(text)
        ]

    def _farthest_from_cue(self, template: LicenseTemplate) -> int:
        spans = [word.span() for word in _WORD.finditer(template.text)]
        if not (keyword_positions := self._cue_positions(template.text, spans)):
            raise ValueError(f"A template of {template.license_id} has no cue word")
        return max(
            min(abs(pos - keyword_pos) for keyword_pos in keyword_positions)
            for pos in range(len(spans))
        )

    def _blocks(
        self, keyword_positions: list[int], size: int
    ) -> Iterator[tuple[int, int]]:
        """Yield word ranges around keywords. Long ones are split, overlapping by a full notice."""
        ranges: list[list[int]] = []
        for keyword_pos in keyword_positions:
            start = max(keyword_pos - self._reach, 0)
            end = min(keyword_pos + self._reach + 1, size)
            if ranges and start <= ranges[-1][1]:
                ranges[-1][1] = end
            else:
                ranges.append([start, end])
        for start, end in ranges:
            for block_start in range(
                start, max(end - self._longest, start + 1), self._longest
            ):
                yield block_start, min(block_start + 2 * self._longest, end)

    def _align(
        self, template_idx: int, saved_bytes: int, block: list[str], offset: int
    ) -> Iterator[_TemplateMatch]:
        """Yield every match of the template in the block within the allowed edit distance."""
        template_words = self._words[template_idx]
        max_edits = self._allowed[template_idx]
        distances = _compute_edit_distances(template_words, block)
        for end in np.flatnonzero(distances[-1] <= max_edits).tolist():
            start, missing, added = _backtrack_alignment(
                distances, template_words, block, end
            )
            edits = int(distances[-1, end])
            yield _TemplateMatch(
                template_idx,
                saved_bytes,
                offset + start,
                offset + end,
                edits,
                missing,
                added,
            )

    def _named(self, notice: LicenseNotice, text: str) -> Iterator[LicenseNotice]:
        """Expand an SPDX tag into one notice per license. Other notices are yielded unchanged."""
        if notice.license_id != LICENSE_LIST_PLACEHOLDER:
            yield notice
            return
        spdx_match = _SPDX_FIRST.match(text, notice.end)
        while spdx_match:
            parts = (
                self._spellings.get(part.lower(), part)
                for part in spdx_match.groups()
                if part
            )
            yield replace(notice, license_id=" WITH ".join(parts), end=spdx_match.end())
            spdx_match = _SPDX_CONTINUATION.match(text, spdx_match.end())

    def _notice(
        self, match: _TemplateMatch, text: str, spans: list[tuple[int, int]]
    ) -> LicenseNotice:
        start = spans[match.first][0]
        end = spans[match.end - 1][1]
        is_negated = _NEGATION.search(text[spans[max(match.first - 4, 0)][0] : start])
        is_doubtful = is_negated or not match.is_confirmed
        verdict = "doubtful" if is_doubtful else "variant" if match.edits else "exact"
        similarity = 1 - match.edits / len(self._words[match.template])
        license_id = self._ids[match.template]
        saved_bytes = match.saved_bytes
        return LicenseNotice(
            license_id,
            start,
            end,
            saved_bytes,
            similarity,
            verdict,
            match.missing,
            match.added,
        )


def _drop_nested_notices(notices: list[LicenseNotice]) -> Iterator[LicenseNotice]:
    """Yield the notices in text order, skipping any that is only part of an SPDX identifier."""
    previous = None
    for notice in sorted(notices, key=lambda notice: notice.start):
        if not (previous and previous.start < notice.start < previous.end):
            yield (previous := notice)


def _match_sort_key(match: _TemplateMatch) -> tuple[int, int]:
    return match.edits, match.first - match.end


def _encode_words(words: list[str]) -> bytes:
    # Pad the input because Zstandard does not search for matches in the last few bytes.
    return f" {' '.join(words)} ########".encode()


def _compressor(dictionary_bytes: bytes | None) -> zstandard.ZstdCompressor:
    dictionary = dictionary_bytes and zstandard.ZstdCompressionDict(
        dictionary_bytes.rstrip(b"#"), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _compute_edit_distances(template_words: list[str], block: list[str]) -> np.ndarray:
    """Build the edit distance table of Sellers' approximate matching algorithm.

    Entry ``[i, j]`` is the minimum number of edits between ``template_words[:i]`` and any span of
    ``block`` that ends at ``j``.
    """
    words = np.array(block, object)
    positions = np.arange(len(block) + 1)
    table = np.zeros((len(template_words) + 1, len(block) + 1), np.int32)
    for row, word in enumerate(template_words, 1):
        previous_row = table[row - 1]
        table[row, 0] = row
        table[row, 1:] = np.minimum(
            previous_row[:-1] + (words != word), previous_row[1:] + 1
        )
        table[row] = np.minimum.accumulate(table[row] - positions) + positions
    return table


def _backtrack_alignment(
    table: np.ndarray, template_words: list[str], block: list[str], column: int
) -> tuple[int, list[str], list[str]]:
    """Backtrack from the end of a match and return its start, missing words and added words."""
    row, missing, added = len(template_words), [], []
    while row:
        is_mismatch = column and template_words[row - 1] != block[column - 1]
        if column and table[row, column] == table[row - 1, column - 1] + is_mismatch:
            row, column = row - 1, column - 1
            if is_mismatch:
                missing.append(template_words[row])
                added.append(block[column])
        elif table[row, column] == table[row - 1, column] + 1:
            missing.append(template_words[row := row - 1])
        else:
            added.append(block[column := column - 1])
    return column, missing[::-1], added[::-1]
