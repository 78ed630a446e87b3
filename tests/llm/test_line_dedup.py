"""Tests that winnowing deletes exactly the same lines as a brute-force comparison of all runs."""

from collections import Counter
from random import Random

import pytest

from slotlake.llm import queries
from slotlake.llm.line_dedup import (
    REPORT_COLUMNS,
    BoilerplateThreshold,
    MinRunLength,
    delete_repeated_runs,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_same_multiset,
    make_documents_df,
    prose,
    read_sample_table,
    add_conflicting_columns,
    words,
)
from tests.support import collect_records, values


def brute_force(texts, min_run=MinRunLength(), boilerplate_copies=None):
    """Deduplicate lines by extending the match with every earlier occurrence as far as possible."""
    non_blank_lines = [
        [
            (line_no, line)
            for line_no, line in enumerate((text or "").split("\n"))
            if words(line)
        ]
        for text in texts
    ]
    line_counts = Counter(line for lines in non_blank_lines for _, line in lines)
    occurrences, results = {}, []
    for text, lines in zip(texts, non_blank_lines):
        deleted = set()
        for start, (line_no, line) in enumerate(lines):
            is_frequent = boilerplate_copies and line_counts[line] >= boilerplate_copies
            if is_frequent and line in occurrences and any(map(str.isalnum, line)):
                deleted.add(line_no)
            for prev_lines, prev_start in occurrences.setdefault(line, []):
                run = []
                for current, previous in zip(lines[start:], prev_lines[prev_start:]):
                    if current[1] != previous[1]:
                        break
                    run.append(current)
                if (
                    len(run) >= min_run.lines
                    or sum(len(run_line) for _, run_line in run) >= min_run.chars
                ):
                    deleted.update(range(line_no, run[-1][0] + 1))
            occurrences[line].append((lines, start))
        remaining_lines = (
            line for n, line in enumerate((text or "").split("\n")) if n not in deleted
        )
        results.append(None if text is None else "\n".join(remaining_lines))
    return results


@pytest.mark.parametrize(
    "minimum", [MinRunLength(1), MinRunLength(3, 25), MinRunLength(6, 40)]
)
def test_texts_with_few_distinct_lines_match_brute_force(cluster_like, minimum):
    rng = Random(minimum.lines)
    line_pool = [
        "",
        " ",
        "a",
        "b",
        "b ",
        "c",
        "é" * 12,
        "d" * 30,
        *(f"line {n}" for n in range(4)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(0, 30))) for _ in range(150)
    ]
    texts += ["same\nthree\nlines"] * 300
    deduped_df = delete_repeated_runs(make_documents_df(cluster_like, texts), minimum)
    assert values(deduped_df, "text", order="doc_id") == brute_force(texts, minimum)


def test_sample_documents_match_brute_force(spark, test_data):
    texts = (
        read_sample_table(test_data, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    deduped_df = queries.deduplicated_lines(spark, str(test_data / "sf0.01"))
    expected = brute_force(texts, boilerplate_copies=10)
    assert (
        values(deduped_df, "text", order="doc_id")
        == expected
        != brute_force(texts)
        != texts
    )
    assert_native_plan(deduped_df)


def test_removes_frequent_short_lines_and_keeps_rare_ones(cluster_like):
    texts = [f"Menu\nown {n}" + ("\nThanks." if n else "") for n in range(10)]
    # The last row is duplicated, which must not count as a tenth occurrence of its last line.
    docs_df = make_documents_df(
        cluster_like, [*texts, texts[9]], doc_id=[*range(10), 9]
    )
    deduped_df = delete_repeated_runs(docs_df, boilerplate=BoilerplateThreshold())
    expected = [
        (texts[0], []),
        *((f"own {n}\nThanks.", [0]) for n in [*range(1, 10), 9]),
    ]
    assert values(deduped_df, "text", "deleted_lines", order="doc_id") == expected


def test_rate_based_boilerplate_excludes_braces_and_is_reported_separately(spark):
    functions = [f"{{\nlog({n});\nreturn {n % 30};\n}}" for n in range(300)]
    texts = [f"Menu\n{function}" for function in functions] + [
        f"Menu\nx\n{functions[0]}"
    ]
    deduped_df = delete_repeated_runs(
        make_documents_df(spark, texts), boilerplate=BoilerplateThreshold(per=20)
    )
    assert values(deduped_df, "text", *REPORT_COLUMNS, order="doc_id") == [
        (texts[0], [], []),
        *((function, [0], [0]) for function in functions[1:]),
        ("x", [0, 2, 3, 4, 5], [0]),
    ]


def test_detects_run_whose_lines_first_occur_elsewhere(spark):
    texts = ["c\nb\na", "x\na\nb\nc\nd", "a\n\nb\nc\nd\ny", "a\nb\nz"]
    deduped_df = delete_repeated_runs(make_documents_df(spark, texts))
    assert values(deduped_df, "text", "deleted_lines", order="doc_id") == [
        (texts[0], []),
        (texts[1], []),
        ("y", [0, 1, 2, 3, 4]),
        (texts[3], []),
    ]


def test_winnowing_covers_every_window_at_expected_density(spark):
    docs_df = make_documents_df(spark, ["\n".join(map(str, range(3000)))])
    selected_df = winnow(docs_df, MinRunLength(9)).selectExpr("numbers[own] AS line")
    line_numbers = [-1, *values(selected_df, "line", order="line"), 3000]
    assert (
        max(
            current - previous
            for previous, current in zip(line_numbers, line_numbers[1:])
        )
        <= 9
    )
    assert len(line_numbers) == pytest.approx(3000 * 2 / 10, rel=0.1)
    assert_native_plan(selected_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    passage = prose(Random(0), 51)
    long_text = "\n".join(map(str, range(40_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        f"own\n{passage}",
        long_text,
        f"{long_text}\nend",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 0, 20, 21]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, doc_id=ids), "_document", "_lines", "lines"
    )
    deduped_rows = collect_records(delete_repeated_runs(docs_df))
    expected = [*EDGE_CASE_TEXTS, passage, passage, "own", long_text, "end"]
    assert_same_multiset(
        [(row["doc_id"], row["text"]) for row in deduped_rows], list(zip(ids, expected))
    )
    assert {(row["_document"], row["_lines"], row["a.b"]) for row in deduped_rows} == {
        ("mine",) * 3
    }


def test_handles_empty_input(spark):
    assert delete_repeated_runs(make_documents_df(spark, [])).isEmpty()
