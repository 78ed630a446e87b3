"""Tests for extraction from stored pages. The malformed markup in these tests is synthetic."""

import json
from collections import Counter
from html.parser import HTMLParser
from random import Random

import pytest

from slotlake.operators import markup, pages
from slotlake.plans import ingest, maintenance
from slotlake.plans.capture import capture_pages, capture_layouts
from slotlake.queries import pages as queries
from slotlake.queries.sql import statement
from slotlake.sources.store import Store
from slotlake.tables import BRONZE, BRONZE_WITH_ORIGIN, PAGES, RAW_ITEMS, RUNS
from tests import page_reader
from tests.support import (
    assert_same_rows,
    utc_time,
    make_df,
    collect_records,
    get_operator_row_counts,
    run_sql,
    values,
    write_tables,
)


def make_page_row(layout, html, page_id=1, **overrides):
    defaults = {
        "run_id": "run",
        "source": f"{layout}-a",
        "scraped_at": utc_time("05-14 08:00"),
    }
    return {
        "page_id": page_id,
        "layout": layout,
        "page_no": 1,
        "html": html,
        **defaults,
        **overrides,
    }


def div(css, *content):
    return f'<div class="{css}">{"".join(content)}</div>'


def lines(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def card(name="REFORM Flow", css="ScheduleListItem is-bookable", button="Book"):
    return div(css, lines("09:00 - 09:50", name, "Kim", "Hall", "3 / 8", button))


def items_of(spark, page_rows):
    layout = page_rows[0]["layout"]
    return pages.extract_items(make_df(spark, PAGES, page_rows), layout)[layout]


def day_group(title):
    return div(
        "ScheduleListGroup",
        div("ScheduleListItem", div("ScheduleListItem_title", title)),
    )


@pytest.fixture(scope="module")
def sample_dir(test_data):
    return str(test_data / "sf0.01")


def extract_reference_items(sample_dir, reader, layout=None, columns=("page_id",)):
    return [
        {**{name: page[name] for name in columns}, "pos": pos, **row}
        for page in run_sql(
            "SELECT DISTINCT * FROM captured_pages", sample_dir
        ).to_pylist()
        if layout in (None, page["layout"])
        for pos, row in enumerate(reader(page_reader.parse(page["html"]), page))
    ]


def test_elements_and_headers_match_reference_parser(spark, sample_dir):
    for query, reader in (
        (queries.page_elements, page_reader.elements),
        (queries.resolve_date_headers, page_reader.headers),
    ):
        assert_same_rows(
            collect_records(query(spark, sample_dir)),
            extract_reference_items(sample_dir, reader),
        )


@pytest.mark.parametrize("layout", pages.EXTRACTORS)
def test_items_match_reference_parser(spark, sample_dir, layout, caplog):
    items_df = getattr(queries, f"scrape_{layout}_pages")(spark, sample_dir)
    reader = page_reader.READERS[layout]
    expected = extract_reference_items(
        sample_dir, reader, layout, ("page_id", "source")
    )
    assert expected and "The store failed" not in caplog.text
    assert_same_rows(collect_records(items_df), expected)


def test_capture_all_sources_saves_every_item(spark, sample_dir, tmp_path):
    items = []
    for layout, reader in page_reader.READERS.items():
        for row in extract_reference_items(
            sample_dir, reader, layout, pages.CAPTURE_COLUMNS
        ):
            origin = {name: row.pop(name) for name in (*pages.CAPTURE_COLUMNS, "pos")}
            items.append(
                {**origin, "id": len(items), "raw": json.dumps(row, sort_keys=True)}
            )
    sql_result = run_sql(
        statement("save_snapshots"), write_tables(tmp_path, {RAW_ITEMS: items})
    )

    bronze_rows = collect_records(queries.capture_all_sources(spark, sample_dir))
    assert_same_rows(
        [
            {**row, "raw": json.dumps(json.loads(row["raw"]), sort_keys=True)}
            for row in bronze_rows
        ],
        [
            {name: (items[row["id"]] | row)[name] for name in bronze_rows[0]}
            for row in sql_result.to_pylist()
        ],
    )


def test_source_yield_counts_pages_and_items_per_source(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    item_counts = Counter(
        row["source"]
        for layout, reader in page_reader.READERS.items()
        for row in extract_reference_items(data_dir, reader, layout, ["source"])
    )
    distinct_pages = run_sql(
        "SELECT DISTINCT source, page_id FROM captured_pages", data_dir
    )
    expected = [
        (name, n, item_counts[name])
        for name, n in Counter(distinct_pages["source"].to_pylist()).items()
    ]
    yield_df = queries.capture_source_yield(spark, data_dir)
    assert values(yield_df, "source", "pages", "items", order="source") == sorted(
        expected
    )


def test_extracts_only_visible_text(spark):
    html = (
        "<script>'<div class=modal-body>'</script><!-- <div class=modal-body> --><![odd]>"
        "<DIV class='wide modal-content'>Tom&nbsp; &amp;\n<b>Jo</b></i><br><style>p {}</style>"
        "<p class=modal-body> </p><span class=modal-bodyx>one<hr>line</span>"
        '<ul class="modal-body"><li>cut off<li class="mod'
    )
    page_rows = [
        make_page_row("modal", html),
        make_page_row("modal", html),
        make_page_row("modal", None, 2),
    ]
    elements_df = pages.extract_page_elements(make_df(spark, PAGES, page_rows))
    assert values(elements_df, "parent_pos", "tag", "classes", "text", order="pos") == [
        (None, "div", ["wide", "modal-content"], "Tom & Jo\noneline\ncut off"),
        (0, "p", ["modal-body"], ""),
        (0, "ul", ["modal-body"], "cut off"),
    ]


def test_parsing_continues_after_overlong_character_reference(spark):
    texts = [f"a&#{'9' * 5000};b", f"&#{'0' * 5000}65;", "last"]
    page_rows = [
        make_page_row("modal", "".join(div("modal-body", text) for text in texts))
    ]
    elements_df = pages.extract_page_elements(make_df(spark, PAGES, page_rows))
    assert values(elements_df, "text", order="pos") == ["a\ufffdb", "A", "last"]


def elements_of(html):
    return markup._ElementCollector(
        markup.ElementSelector(("a", "b"), descendants=True)
    ).read(html)


def test_only_irregular_tags_fall_back_to_html_parser(monkeypatch):
    offsets = []
    original_parse = HTMLParser.parse_starttag

    def spy_parse_starttag(parser, offset):
        offsets.append(offset)
        return original_parse(parser, offset)

    monkeypatch.setattr(HTMLParser, "parse_starttag", spy_parse_starttag)
    html = '<div id="x" class="a"><p>one</p><P class=b>two</P><br></div>'
    assert [element["text"] for element in elements_of(html)] == [
        "one\ntwo",
        "one",
        "two",
        "",
    ]
    assert offsets == [html.index("<P")]


def test_plain_tag_fast_path_matches_html_parser(monkeypatch):
    # Synthetic fragments, many of them deliberately malformed.
    fragments = """<div class="a">|<p class=" b  a">|<i id="x" class="b" data-y="<p>">|</div>|</p>
        |<b title='class="a"'>|<b class="&#97;">|<b class="c" class="a">|<b data-class="a">|<br>
        |<b class="a"/>|<B CLASS="a">|<b class=a>|<b class="">|<b class>|</b >|</b class="a">|</>
        |<script>|</script>|<style class="a">|</style>|<title>|</title>|<!--|-->|<![x]>|<|>|"|&
        |<b class=a/>|<b id=x.y class='b a'>|<b class="'a">|<b id=x"y class=b>|<b id= class=a>
        |&amp;|&am|p;|&#10;|\xa0|\x00|word| |<p class="a|<img class="a" src="?a&b">""".split(
        "|"
    )
    rng = Random(0)
    documents = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)
    ]
    fast_path_results = list(map(elements_of, documents))
    monkeypatch.setattr(markup._ElementCollector, "_read_plain_tags", lambda *_: None)
    assert any(fast_path_results) and fast_path_results == list(
        map(elements_of, documents)
    )


def test_item_elements_are_not_duplicated_for_day_group(spark):
    items_df = items_of(spark, [make_page_row("list", day_group("Flow") * 10)])
    assert len(items_df.collect()) == 10
    assert get_operator_row_counts(items_df, "Generate") == [20]


def test_extracts_items_from_nested_blocks_and_incomplete_pages(spark):
    def make_item(title, *content, css="ScheduleListItem"):
        return div(css, *content, div("ScheduleListItem_title", title))

    header = div("ScheduleListGroup_date", "TODAY")
    html = make_item("in no group") + div(
        "ScheduleListGroup",
        make_item("outer", make_item("inner", header)),
        day_group("undated"),
        make_item(
            "its own group",
            make_item("within"),
            css="ScheduleListItem ScheduleListGroup",
        ),
    )
    page_rows = [make_page_row("list", html, source=None)] * 2 + [
        make_page_row("list", None, 2),
        make_page_row("list", "", 3),
    ]
    assert values(
        items_of(spark, page_rows), "class_name", "date", "time", order="pos"
    ) == [
        ("inner", "14/05/2025", None),
        ("inner", "14/05/2025", None),
        ("undated", None, None),
        ("within", None, None),
    ]


def test_deduplicates_pages_across_partitions(spark):
    duplicates_df = make_df(
        spark, PAGES, [make_page_row("card", card() * 2)] * 64
    ).repartition(16)
    assert values(
        pages.extract_items(duplicates_df, "card")["card"], "pos", order="pos"
    ) == [0, 1]


def test_date_header_parsing_is_layout_specific(spark):
    cases = {
        "SATURDAY 21 JUNE": ("21/06/2025", None, "21/06/2025"),
        "Friday 6 jun": ("06/06/2025", "06/06/2025", None),
        "Friday 6 June": ("06/06/2025", None, None),
        "MONDAY 31 JUNE": ("31/06/2025", None, None),
        "FRIDAY 6 JUIN (closed)": ("06/00/2025", None, None),
        "FRIDAY 6th JUNE": (None, None, None),
        "Today": ("14/05/2025", "14/05/2025", None),
    }
    css = "ScheduleListGroup_date heading ScheduleListGroup_header"
    html = "".join(div(css, header) for header in cases)
    page_rows = [
        make_page_row(layout, html, id)
        for id, layout in enumerate(["list", "studio", "card"])
    ]
    headers_df = pages.extract_date_headers(make_df(spark, PAGES, page_rows))
    actual = values(headers_df, "date", order=["pos", "page_id"])
    assert actual == [
        date or header for header, dates in cases.items() for date in dates
    ]


def test_keeps_list_items_with_missing_fields(spark):
    misplaced_count = div("level-left", "1 / 2")
    html = div("ScheduleListItem", "outside any group") + div(
        "ScheduleListGroup",
        div("ScheduleListItem"),
        div("ScheduleListItem", div("ScheduleListItem_location", " "), misplaced_count),
    )
    items_df = items_of(spark, [make_page_row("list", html)])
    assert values(
        items_df, "date", "time", "location", "availability", order="pos"
    ) == [
        (None, None, "Location not specified", "Not specified"),
        (None, None, "", "Not specified"),
    ]


def test_cards_use_preceding_date_header_on_same_page(spark):
    header = div("ScheduleListGroup_header", "FRIDAY 9 MAY")
    skipped_cards = card("Reform Flow") + card(css="ScheduleListItem") + card(button="")
    page_rows = [
        make_page_row("card", card() + header + skipped_cards + card() * 2),
        make_page_row("card", card(), 2),
    ]
    items_df = items_of(spark, page_rows)
    assert values(items_df, "date", order=["page_id", "pos"]) == [
        "",
        "09/05/2025",
        "09/05/2025",
        "",
    ]


def test_modal_lines_are_classified_by_pattern(spark):
    body = lines(
        *(
            "Kim",
            "Sophie",
            "Reformer",
            "Laura V.",
            "maandag 5 mei",
            "3/4",
            "10:00-10:50",
        ),
        *("Welkom bij ons pilates huis", "Pilates I", "Pilates II"),
    )
    html = div("modal-content") + div("modal-content", div("modal-body", body)) * 150
    items_df = items_of(spark, [make_page_row("modal", html)])
    fields = values(items_df, "date", "time", "capacity", "instructor", "description")
    assert fields == [("", "10:00-10:50", "3/4", "Sophie", "Pilates I")] * 150


def test_grid_cells_are_split_on_button_labels(spark):
    cells = [
        lines("a", "RESERVEER", "a", "b", "RESERVEER"),
        *[""] * 12,
        lines("WACHTLIJST", "c"),
    ]
    html = div("bs-week-card", *(div(pages.WEEK_CELLS[0], cell) for cell in cells))
    items_df = items_of(spark, [make_page_row("grid", html, page_no=2)] * 2)
    assert values(items_df, "week_day", "date", "details", "status", order="pos") == [
        ("Week 2 Maandag", "19/05/2025", ["a"], "RESERVEER"),
        ("Week 2 Maandag", "19/05/2025", ["b"], None),
        ("Week 2 Zondag", "25/05/2025", ["c"], "WACHTLIJST"),
    ]


def test_capture_reports_findings_and_is_idempotent(spark, store, caplog):
    malformed_page = make_page_row(
        "card", f"&#{'9' * 5000};", 2, run_id="broken", source="card-b"
    )
    pages_df = make_df(
        spark, PAGES, [make_page_row("card", card() * 2), malformed_page]
    )
    capture_pages(store, pages_df, "card", git_sha="abc")
    findings = capture_pages(store, pages_df, "card").findings

    assert len(set(values(store.read(BRONZE), "id"))) == store.read(BRONZE).count() == 2
    assert values(store.read(RUNS), "run_id", "git_sha") == [("run", "abc")]
    assert dict(values(findings["source_yield"], "source", "items")) == {
        "card-a": 2,
        "card-b": 0,
    }
    assert values(findings["missing_fields"], "field", "first_positions") == [
        ("date", [0, 1])
    ]
    assert values(findings["addresses"], "address") == ["Hall"]
    assert (
        "1 sources gave no items" in caplog.text
        and "missing_fields: 1 rows" in caplog.text
    )


def test_all_findings_are_stored_at_default_log_level(spark, store, tmp_path):
    page_rows = [
        make_page_row("card", card().replace("Hall", f"Hall {n}"), n, run_id=f"run {n}")
        for n in range(45)
    ]
    capture_pages(store, make_df(spark, PAGES, page_rows), "card")
    [findings_dir] = (tmp_path / "store/_findings").iterdir()
    for name in ("addresses", "missing_fields"):
        assert spark.read.parquet(f"{findings_dir}/{name}.parquet").count() == 45


@pytest.mark.parametrize(
    "layouts", [("list", "studio"), ("studio", "list")], ids="-".join
)
def test_both_layouts_of_a_capture_are_loaded_once(spark, store, sample_dir, layouts):
    pages_df = spark.read.parquet(f"{sample_dir}/{PAGES.name}.parquet")
    for layout in (*layouts, layouts[0]):
        capture_layouts(store, pages_df, layout)
    origin_columns = ("page_id", "run_id")
    expected = [
        (row["page_id"], row["pos"], row["run_id"])
        for name in layouts
        for row in extract_reference_items(
            sample_dir, page_reader.READERS[name], name, origin_columns
        )
    ]
    bronze_df = store.read(BRONZE_WITH_ORIGIN)
    assert sorted(values(bronze_df, "page_id", "pos", "run_id")) == sorted(expected)
    assert len(set(values(bronze_df, "id"))) == len(expected)
    assert sorted(values(store.read(RUNS), "run_id")) == sorted(
        {row[2] for row in expected}
    )


def test_pages_are_loaded_once_across_fallback_and_archive(spark, store, tmp_path):
    layouts = ("list", "studio")
    page_rows = [
        make_page_row(name, day_group(name), id, source="list-a")
        for id, name in enumerate(layouts)
    ]
    page_rows[1]["scraped_at"] = utc_time("05-19 00:01")
    pages_df = make_df(spark, PAGES, page_rows)
    fallback_dir = str(tmp_path / "fallback")
    for layout in layouts:
        capture_layouts(None, pages_df, layout, fallback=fallback_dir)
    capture_layouts(store, pages_df, "list")
    ingest.load_fallback(store, fallback_dir)
    assert values(store.read(BRONZE_WITH_ORIGIN), "page_id", order="id") == [0, 1]

    maintenance.archive_runs(
        store, Store(spark, str(tmp_path / "archive")), utc_time("06-01")
    )
    capture_layouts(store, pages_df, "list")
    assert store.read(BRONZE).isEmpty()


@pytest.mark.parametrize("partitions", [2, 8])
def test_ids_follow_page_order_regardless_of_partitioning(
    cluster_like, tmp_path, partitions
):
    cluster_like.conf.set("spark.sql.shuffle.partitions", partitions)
    html = div("modal-content", div("modal-body", lines("Kim"))) * 3
    store = Store(cluster_like, str(tmp_path))
    pages_df = make_df(
        cluster_like, PAGES, [make_page_row("modal", html, -n) for n in range(40)]
    )
    capture_pages(store, pages_df, "modal")
    positions = values(store.read(BRONZE_WITH_ORIGIN), "page_id", "pos", order="id")
    assert positions == [(n, pos) for n in range(-39, 1) for pos in range(3)]


def test_captures_saved_to_fallback_can_be_loaded_later(spark, store, tmp_path):
    fallback_dir = str(tmp_path / "fallback")
    html = div("modal-content", div("modal-body", lines("Kim")))
    for run_id in ("first", "second"):
        pages_df = make_df(spark, PAGES, [make_page_row("modal", html, run_id=run_id)])
        assert (
            capture_pages(None, pages_df, "modal", fallback=fallback_dir).sink
            == "fallback"
        )
    ingest.load_fallback(store, fallback_dir)
    assert values(store.read(BRONZE), "run_id", order="id") == ["first", "second"]


def test_rejects_unknown_site_family(spark, store):
    with pytest.raises(ValueError, match="Unknown site family"):
        capture_pages(store, make_df(spark, PAGES, []), "studio")
