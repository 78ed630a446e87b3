"""Parse stored HTML pages into element rows. This is the only extraction step that runs in Python.

Spark has no HTML reader, so each task uses the standard library's parser. The elements are
interpreted downstream with DataFrame operations, in :mod:`slotlake.operators.pages`.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotlake.operators.frames import get_shuffle_partitions, repartition_small_scan

ELEMENT_SCHEMA = """pos int, parent_pos int, tag string, classes array<string>, text string,
    has_own_text boolean, path array<struct<pos: int, css: string>>"""

_LINE_BREAK_TAGS = frozenset(
    {"br", "div", "p", "ul", "li", "h1", "h2", "h3", "h4", "h5", "h6"}
)
_INVISIBLE_TAGS = frozenset({"script", "style"})
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_ROWS_PER_BATCH = 10_000

# Fast-path pattern: optional text followed by an unambiguous tag, meaning one that is well formed,
# lowercase and not an HTML raw text element.
_RAW_TEXT_TAGS_PATTERN = (
    "iframe|noembed|noframes|noscript|plaintext|script|style|textarea|title|xmp"
)
_TAG_NAME_PATTERN = f"(?!{_RAW_TEXT_TAGS_PATTERN})([a-z][a-z0-9]*+)"
_CLASS_ATTRIBUTE_PATTERN = r""" class=("[^"'&]*+"|'[^"'&]*+'|[\w.-]++)"""
_OTHER_ATTRIBUTES_PATTERN = (
    r"""(?: (?!class=)[a-z-]++=(?:"[^"]*+"|'[^']*+'|[\w.-]++))*+"""
)
_SIMPLE_TAG_PATTERN = re.compile(
    f"([^<]*+)<(?:/{_TAG_NAME_PATTERN}|{_TAG_NAME_PATTERN}{_OTHER_ATTRIBUTES_PATTERN}(?:{_CLASS_ATTRIBUTE_PATTERN}{_OTHER_ATTRIBUTES_PATTERN})?)>"
)


def shorten_char_refs(html: str) -> str:
    """Shorten numeric character references that are too long for Python to convert.

    The decoded text is unchanged: leading zeros are insignificant, and any value of eight or more
    digits decodes to U+FFFD.
    """
    return _LONG_CHAR_REF_PATTERN.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )


class _ElementCollector(HTMLParser):
    """Collects the selected elements of one page along with their visible text."""

    def __init__(self, selector: ElementSelector) -> None:
        super().__init__()
        self._wanted = frozenset(selector.classes)
        self._descendants = selector.descendants
        self._elements: list[dict] = []
        self._visible: list[str] = []
        self._open: list[tuple[str, dict | None, int]] = []
        self._open_tags: dict[str, int] = defaultdict(int)
        self._enclosing: list[dict] = [{"pos": None, "path": []}]

    def read(self, html: str) -> list[dict]:
        self.feed(shorten_char_refs(html))
        # If the page ends inside a tag or comment, close() would emit that fragment as text.
        if not self.rawdata.startswith("<"):
            self.close()
        while self._open:
            self._close_innermost()
        return self._elements

    def parse_starttag(self, i: int) -> int:
        return self._read_plain_tags(i) or super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        return self._read_plain_tags(i) or super().parse_endtag(i)

    def _read_plain_tags(self, start: int) -> int | None:
        """Parse consecutive simple tags and return the end offset of the last one, if any.

        This is a fast path: the base class tolerates malformed markup, which costs several regex
        matches per tag.
        """
        end = None
        while match := _SIMPLE_TAG_PATTERN.match(self.rawdata, end or start):
            text, end_tag, start_tag, classes = match.groups("")
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag)
            else:
                self._enter(start_tag, classes.strip("\"'").split())
            end = match.end()
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        classes = next((value or "" for name, value in attrs if name == "class"), "")
        self._enter(tag, classes.split())

    def _enter(self, tag: str, classes: list[str]) -> None:
        if tag in _LINE_BREAK_TAGS:
            self._visible.append("\n")
        matched_classes = self._wanted.intersection(classes)
        parent, element = self._enclosing[-1], None
        if matched_classes or (self._descendants and parent["path"]):
            pos = len(self._elements)
            element = {
                "pos": pos,
                "parent_pos": parent["pos"],
                "tag": tag,
                "classes": classes,
                "has_own_text": False,
                "path": parent["path"]
                + [(pos, css_class) for css_class in sorted(matched_classes)],
            }
            self._elements.append(element)
            self._enclosing.append(element)
        self._open.append((tag, element, len(self._visible)))
        self._open_tags[tag] += 1
        if tag in _VOID_TAGS:
            self._close_innermost()

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag] and self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        tag, element, _ = self._open[-1] if self._open else ("", None, 0)
        if tag not in _INVISIBLE_TAGS:
            self._visible.append(data.replace("\n", " "))
            if element and data.strip():
                element["has_own_text"] = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class rejects most such markup."""
        return self.parse_bogus_comment(i, report)

    def _close_innermost(self) -> str:
        tag, element, text_start = self._open.pop()
        self._open_tags[tag] -= 1
        if element:
            words_by_line = map(
                str.split, "".join(self._visible[text_start:]).split("\n")
            )
            element["text"] = "\n".join(map(" ".join, filter(None, words_by_line)))
            self._enclosing.pop()
        if tag in _LINE_BREAK_TAGS:
            self._visible.append("\n")
        return tag


@dataclass(frozen=True)
class ElementSelector:
    """Selects elements with any of the CSS ``classes`` and, optionally, their ``descendants``."""

    classes: Collection[str]
    descendants: bool = False


def read_elements(
    pages: DataFrame, selector: ElementSelector | Mapping[str, ElementSelector]
) -> DataFrame:
    """Return one row per selected element, with all of its page's columns except ``html``.

    ``selector`` may be a mapping keyed by page ``layout``. ``pos`` numbers a page's rows in
    document order. ``text`` is the visible text, as trimmed, non-blank lines. ``path`` lists the
    matched CSS classes of the element and its ancestors, outermost first. Pages are deduplicated.
    """
    return deduplicate_page_elements(parse_pages(pages, selector))


def deduplicate_page_elements(elements: DataFrame) -> DataFrame:
    """Keep each page's elements from the first task that parsed it, partitioned by ``page_id``."""
    first_task = F.min("task").over(Window.partitionBy("page_id"))
    # An explicit count stops Spark from coalescing these small but compute-heavy partitions.
    repartitioned = elements.repartition(get_shuffle_partitions(elements), "page_id")
    return (
        repartitioned.withColumn("first", first_task)
        .where("task = first")
        .drop("task", "first")
    )


def parse_pages(
    pages: DataFrame, selector: ElementSelector | Mapping[str, ElementSelector]
) -> DataFrame:
    """Parse pages into element rows, tagged with the ``task`` that produced them.

    Each task skips pages it has already parsed, so the HTML need not be shuffled to deduplicate
    redelivered pages.
    """
    if by_layout := isinstance(selector, Mapping):
        pages = pages.where(F.col("layout").isin(*selector))
    pages = repartition_small_scan(pages.where("html IS NOT NULL"), "page_id")
    page_fields = [field for field in pages.schema if field.name != "html"]
    element_schema = StructType.fromDDL(ELEMENT_SCHEMA)
    element_type = pa.struct(to_arrow_schema(element_schema))

    def build_batch(
        batch: pa.RecordBatch, page_indices: list[int], elements: list[dict]
    ) -> pa.RecordBatch:
        page_rows = batch.drop_columns(["html"]).take(page_indices)
        columns = page_rows.columns + pa.array(elements, element_type).flatten()
        return pa.RecordBatch.from_arrays(
            columns, page_rows.schema.names + element_schema.names
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_page_ids = set()
        for batch in batches:
            page_indices, elements = [], []
            for index, page_id in enumerate(batch["page_id"].to_pylist()):
                if page_id in seen_page_ids:
                    continue
                seen_page_ids.add(page_id)
                page_selector = (
                    selector[batch["layout"][index].as_py()] if by_layout else selector
                )
                page_elements = _ElementCollector(page_selector).read(
                    batch["html"][index].as_py()
                )
                page_indices += [index] * len(page_elements)
                elements += page_elements
                if len(elements) >= _ROWS_PER_BATCH:
                    yield build_batch(batch, page_indices, elements)
                    page_indices, elements = [], []
            if elements:
                yield build_batch(batch, page_indices, elements)

    parsed = pages.mapInArrow(
        parse_partition, StructType(page_fields + element_schema.fields)
    )
    return parsed.withColumn("task", F.spark_partition_id())


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
