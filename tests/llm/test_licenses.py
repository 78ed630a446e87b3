"""Tests for license detection, using notices inserted into synthetic text."""

import re
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
import zstandard

from slotlake.llm import licenses, queries
from slotlake.llm.license_templates import (
    BUILT_IN_TEMPLATES,
    LICENSE_LIST_PLACEHOLDER,
    LicenseTemplate,
)
from slotlake.llm.licenses import LICENSE_KEYWORD_PATTERN, LicenseScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import physical_plan, values

SCANNER = LicenseScanner(
    BUILT_IN_TEMPLATES, LICENSE_KEYWORD_PATTERN, min_similarity=0.8
)
MIT_GRANT = next(
    t.text for t in BUILT_IN_TEMPLATES if t.text.startswith("Permission is hereby")
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
TEXT_TEMPLATES = [
    template
    for template in BUILT_IN_TEMPLATES
    if template.license_id != LICENSE_LIST_PLACEHOLDER
]
SPDX_TAG_TEMPLATES = [
    LicenseTemplate(t.license_id, f"SPDX-License-Identifier: {t.license_id}")
    for t in TEXT_TEMPLATES
]
BSD_3_GRANT = next(t.text for t in TEXT_TEMPLATES if "endorse" in t.text)


def test_detects_every_template_at_any_position():
    rng = Random(0)
    for template in (TEXT_TEMPLATES + SPDX_TAG_TEMPLATES) * 20:
        prefix, suffix = (prose(rng, rng.choice([0, 3, 200])) for _ in range(2))
        text = f"🔥 {prefix} {template.text.upper()} {suffix}"
        [notice] = SCANNER.scan(text)
        assert (notice.license_id, notice.verdict) == (template.license_id, "exact")
        assert text[notice.start : notice.end] == template.text.upper().rstrip(".")


@pytest.mark.parametrize(
    ("line", "license_id"),
    [
        ("All rights reserved.", ALL_RIGHTS_RESERVED),
        ("Released under the MIT License.", "MIT"),
    ],
)
def test_detects_short_notice_regardless_of_compression_savings(
    test_data, line, license_id
):
    texts = pq.read_table(test_data / "sf0.1/documents.parquet")["text"].to_pylist()
    # Only the end of each text shares a block with the notice, so the rest can be skipped.
    suffixes = [text[-600:] for text in texts]
    missed = [
        suffix
        for suffix in suffixes
        if not any(
            (notice.license_id, notice.similarity) == (license_id, 1)
            and notice.start > len(suffix)
            for notice in SCANNER.scan(f"{suffix}\n{line}")
        )
    ]
    assert len(missed) == 0


def test_matching_template_has_highest_compression_savings():
    (best_index, best_savings), *others = SCANNER.rank(
        MIT_GRANT.lower().replace(",", "").split()
    )
    assert BUILT_IN_TEMPLATES[best_index].text == MIT_GRANT
    assert all(best_savings > 3 * savings for _, savings in others)
    assert SCANNER.rank(prose(Random(0), 80).split()) == []


def reference_ranking(text):
    """Rank templates by bytes saved on the full text, descending, using Zstandard directly."""

    def normalize(text):
        return f" {' '.join(re.findall(r'[0-9]+(?:[.][0-9]+)+|[a-z0-9]+', text.lower()))} ".encode()

    def compressed_size(dictionary):
        dictionary = dictionary and zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(12, dictionary, write_content_size=False)
        return len(compressor.compress(normalize(text) + b"#" * 8))

    savings = [
        (t.license_id, compressed_size(None) - compressed_size(normalize(t.text)))
        for t in BUILT_IN_TEMPLATES
    ]
    return sorted(savings, key=lambda entry: -entry[1])


def test_full_grant_matches_top_of_reference_ranking():
    for grant in (
        template.text for template in TEXT_TEMPLATES if len(template.text) > 150
    ):
        [notice] = SCANNER.scan(grant)
        assert (notice.license_id, notice.saved_bytes) == reference_ranking(grant)[0]


def test_ranking_breaks_ties_between_confirmed_templates(monkeypatch):
    # The BSD-3-Clause grant contains the BSD-2-Clause grant verbatim.
    assert [notice.license_id for notice in SCANNER.scan(BSD_3_GRANT)] == [
        "BSD-3-Clause"
    ]
    rng = Random(0)
    random_compressor = SimpleNamespace(compress=lambda _: bytes(rng.randrange(999)))
    monkeypatch.setattr(licenses, "_compressor", lambda _: random_compressor)
    random_scanner = LicenseScanner(
        BUILT_IN_TEMPLATES, LICENSE_KEYWORD_PATTERN, min_similarity=0.8
    )
    assert "BSD-2-Clause" in {
        random_scanner.scan(BSD_3_GRANT)[0].license_id for _ in range(20)
    }


@pytest.mark.parametrize(
    ("expression", "ids"),
    [
        ("MIT-0 */", ["MIT-0"]),
        ("GPL-3.0-or-later.\nOR SO", ["GPL-3.0-or-later"]),
        ("mit OR Apache-2.0 or so", ["MIT", "Apache-2.0"]),
        (
            "(ISC AND GPL-2.0+ WITH Font-exception-2.0)",
            ["ISC", "GPL-2.0+ WITH Font-exception-2.0"],
        ),
        ("\nMIT", []),
    ],
)
def test_parses_full_spdx_expression(expression, ids):
    notices = SCANNER.scan(f"// SPDX-License-Identifier: {expression}")
    assert [(notice.license_id, notice.verdict) for notice in notices] == [
        (spdx_id, "exact") for spdx_id in ids
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            MIT_GRANT.replace("any person", "you"),
            ("MIT", "variant", ["any", "person"], ["you"]),
        ),
        (MIT_GRANT.replace("hereby", "hereby not"), ("MIT", "doubtful", [], ["not"])),
        (
            "Under the Apache License, Version 1.1.",
            ("Apache-2.0", "doubtful", ["2.0"], ["1.1"]),
        ),
        ("It is not licensed under the MIT License.", ("MIT", "doubtful", [], [])),
        ("Why not? Released under the\n * MIT license", ("MIT", "exact", [], [])),
        ("Licensed under CC BY-NC 4.0.", ("CC-BY-NC-4.0", "exact", [], [])),
    ],
    ids=range(6),
)
def test_verdict_depends_on_wording(text, expected):
    [notice] = SCANNER.scan(text)
    assert (notice.license_id, notice.verdict, notice.missing, notice.added) == expected


def test_ignores_license_keywords_in_unrelated_text():
    assert (
        SCANNER.scan(
            "She reserved a table, and all had the rights to a driving license."
        )
        == []
    )


def test_custom_templates_must_match_keyword_pattern():
    templates = [LicenseTemplate("House", "Share this recipe with every neighbour.")]
    with pytest.raises(ValueError, match="cue"):
        LicenseScanner(templates, LICENSE_KEYWORD_PATTERN, 0.8)
    [notice] = LicenseScanner(templates, "recipe", 0.8).scan(
        "Do share this recipe with every neighbour"
    )
    assert notice.license_id == "House"


def test_sample_documents_match_substring_search(spark, test_data):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "under the MIT License",
    }
    texts = (
        read_sample_table(test_data, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    normalized = (" ".join(text.lower().split()) for text in texts)
    expected = [
        [spdx_id for spdx_id, phrase in phrases.items() if phrase.lower() in text]
        for text in normalized
    ]
    scanned_df = queries.license_notices(spark, str(test_data / "sf0.01"))
    assert any(expected) and values(scanned_df, "licenses", order="doc_id") == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = f"{prose(Random(0), 200_000)} Released under the MIT License."
    texts = [
        *EDGE_CASE_TEXTS,
        "license",
        long_text,
        *["All rights reserved. " * 500] * 2,
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[None] * 99), "notices", "licenses"
    )
    scanned_df = scan_licenses(docs_df).selectExpr("licenses", "size(notices) AS count")
    expected = (
        [([], 0)] * (len(EDGE_CASE_TEXTS) + 1)
        + [(["MIT"], 1)]
        + [([ALL_RIGHTS_RESERVED], 500)] * 2
    )
    assert values(scanned_df, "licenses", "count") == expected
    assert "Exchange" not in physical_plan(scanned_df)
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
