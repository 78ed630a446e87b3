"""Pure-Python, single-page reference parsers for each layout, used to test the Spark extractors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from html.parser import HTMLParser

from slotlake.functions.dates import DUTCH_WEEKDAYS, ENGLISH_WEEKDAYS
from slotlake.operators import pages as css


@dataclass(eq=False)
class Node:
    tag: str
    classes: list[str]
    parent: Node | None
    children: list[Node | str] = field(default_factory=list)

    def descendants(self) -> Iterator[Node]:
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def select(self, selector: str) -> list[Node]:
        """Return the descendants that match a CSS selector such as ``div.a.b`` or ``.a span``."""
        first, _, rest = selector.partition(" ")
        tag, *classes = first.split(".")
        matches = [
            n
            for n in self.descendants()
            if tag in ("", n.tag) and {*classes} <= {*n.classes}
        ]
        return (
            [inner for node in matches for inner in node.select(rest)]
            if rest
            else matches
        )

    def first_text(self, selector: str, default: str | None = None) -> str | None:
        return next((node.text for node in self.select(selector)), default)

    def _flow(self) -> str:
        inner = "".join(c if isinstance(c, str) else c._flow() for c in self.children)
        return (
            f"\0{inner}\0" if re.fullmatch("br|div|p|ul|li|h[1-6]", self.tag) else inner
        )

    @property
    def text(self) -> str:
        lines = re.sub(r"\s+", " ", self._flow()).split("\0")
        return "\n".join(line.strip() for line in lines if line.strip())


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.current = Node("", [], None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, (dict(attrs).get("class") or "").split(), self.current)
        self.current.children.append(node)
        if tag not in ("br", "hr", "img", "link", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        if tag == self.current.tag:
            self.current = self.current.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    return builder.root


def _parse_header_date(header: str | None, page: dict) -> str | None:
    if header is None:
        return None
    layout = page["layout"]
    words = header.split()
    year = page["scraped_at"].year
    if header == "TODAY" or (layout != "card" and header.upper() == "TODAY"):
        return f"{page['scraped_at']:%d/%m/%Y}"
    if len(words) < 3 or not re.fullmatch("[0-9][0-9]?", words[1]):
        return header
    if layout == "list":
        month = _try_parse(words[2], "%B") or _try_parse(words[2], "%b")
        return f"{int(words[1]):02d}/{month.month if month else 0:02d}/{year}"
    if len(words) > 3 or (
        layout == "card" and words[0] not in map(str.upper, ENGLISH_WEEKDAYS)
    ):
        return header
    date_format = "%d %B %Y" if layout == "card" else "%d %b %Y"
    parsed_date = _try_parse(f"{words[1]} {words[2]} {year}", date_format)
    return f"{parsed_date:%d/%m/%Y}" if parsed_date else header


def _try_parse(text: str, date_format: str) -> datetime | None:
    try:
        return datetime.strptime(text, date_format)
    except ValueError:
        return None


def elements(root: Node, _page: dict) -> Iterator[dict]:
    blocks = [
        node for node in root.descendants() if {*node.classes} & {*css.TIMETABLE_BLOCKS}
    ]
    positions = {node: pos for pos, node in enumerate(blocks)}
    for node in blocks:
        ancestor = node.parent
        while ancestor and ancestor not in positions:
            ancestor = ancestor.parent
        yield dict(
            parent_pos=positions.get(ancestor),
            tag=node.tag,
            classes=node.classes,
            text=node.text,
        )


HEADER_SELECTORS = {
    "list": f".{css.GROUP_DATE}",
    "studio": f"div.{css.GROUP_DATE}.heading",
    "card": f"div.{css.GROUP_HEADER}",
}


def headers(root: Node, page: dict) -> Iterator[dict]:
    for node in (
        root.select(HEADER_SELECTORS[page["layout"]])
        if page["layout"] in HEADER_SELECTORS
        else []
    ):
        yield dict(
            layout=page["layout"],
            header=node.text,
            date=_parse_header_date(node.text, page),
        )


def _iter_dated_items(root: Node, page: dict) -> Iterator[tuple[str | None, Node]]:
    for group in root.select(f".{css.GROUP}"):
        for item in group.select(f".{css.ITEM}"):
            yield _parse_header_date(
                group.first_text(HEADER_SELECTORS[page["layout"]]), page
            ), item


def list_items(root: Node, page: dict) -> Iterator[dict]:
    for date, item in _iter_dated_items(root, page):
        time = item.first_text(f".{css.ITEM_TIME}")
        yield dict(
            date=date,
            time=time and time.split("\n")[0],
            class_name=item.first_text(f".{css.ITEM_TITLE}"),
            location=item.first_text(f".{css.ITEM_LOCATION}", "Location not specified"),
            availability=item.first_text(
                f".{css.ITEM_PARTICIPANTS} .level-left", "Not specified"
            ),
            booking_status=item.first_text(f".{css.BOOK_BUTTON}", "Unknown"),
        )


def studio_items(root: Node, page: dict) -> Iterator[dict]:
    for date, item in _iter_dated_items(root, page):
        yield dict(
            date=date,
            type=item.first_text(f".{css.ITEM_TITLE}"),
            time=item.first_text(f".{css.ITEM_TIME}"),
            location=item.first_text(f".{css.ITEM_LOCATION} span"),
            status=item.first_text(f".{css.BOOK_COLUMN} .{css.BOOK_BUTTON}"),
        )


def card_items(root: Node, page: dict) -> Iterator[dict]:
    index_of = list(root.descendants()).index
    for card in root.select(f"div.{css.ITEM}.is-bookable"):
        preceding_headers = [
            node.text
            for node in root.select(HEADER_SELECTORS["card"])
            if index_of(node) < index_of(card)
        ]
        lines = card.text.split("\n")
        if "REFORM" in card.text and len(lines) >= 6:
            yield dict(
                zip(css.CARD_LINES, lines),
                date=(
                    _parse_header_date(preceding_headers[-1], page)
                    if preceding_headers
                    else ""
                ),
            )


def _classify_line(line: str) -> str:
    if "Welkom bij" in line or "Tot snel!" in line:
        return "greeting"
    masked = re.sub("[0-9]", "9", line)
    lowered = line.lower()
    if (
        re.fullmatch("[A-Za-z]+ 99 [A-Za-z]+", masked)
        and line.split()[0].title() in DUTCH_WEEKDAYS
    ):
        return "date"
    if [part.strip() for part in masked.split("-")] == ["99:99", "99:99"]:
        return "time"
    if re.fullmatch("9+ ?/ ?9+", masked):
        return "capacity"
    if "pilates" in lowered:
        return "description"
    is_name = line.isascii() and line.replace(" ", "").isalpha()
    return (
        "instructor"
        if is_name and not re.search("reformer|core|lichaam", lowered)
        else "other"
    )


def modal_items(root: Node, _page: dict) -> Iterator[dict]:
    for modal in root.select(f".{css.MODAL}"):
        if (body := modal.first_text(f".{css.MODAL_BODY}")) is not None:
            lines = body.split("\n")
            match_indexes = {
                "date": -1,
                "time": -1,
                "capacity": -1,
                "instructor": -1,
                "description": 0,
            }
            yield {
                line_type: (
                    [line for line in lines if _classify_line(line) == line_type]
                    or [""]
                )[index]
                for line_type, index in match_indexes.items()
            }


def grid_items(root: Node, page: dict) -> Iterator[dict]:
    for card in root.select(f".{css.WEEK_CARD}"):
        cells = [
            node for node in card.descendants() if {*node.classes} & {*css.WEEK_CELLS}
        ]
        for cell_index, cell in enumerate(cells):
            day_offset = (
                7 * (page["page_no"] - 1)
                + cell_index % 7
                - page["scraped_at"].weekday()
            )
            nodes_with_text = [
                node
                for node in cell.descendants()
                if any(
                    isinstance(child, str) and child.strip() for child in node.children
                )
            ]
            tokens = list(dict.fromkeys(node.text for node in nodes_with_text))
            boundaries = [
                -1,
                *(i for i, token in enumerate(tokens) if token in css.GRID_TERMINATORS),
            ]
            for start, end in zip(boundaries, [*boundaries[1:], None]):
                if details := tokens[start + 1 : end]:
                    inherited_status = (
                        tokens[start] if start - 1 in boundaries else None
                    )
                    yield dict(
                        week_day=f"Week {page['page_no']} {DUTCH_WEEKDAYS[cell_index % 7]}",
                        date=f"{page['scraped_at'] + timedelta(days=day_offset):%d/%m/%Y}",
                        status=inherited_status if end is None else tokens[end],
                        details=details,
                    )


READERS = {
    "list": list_items,
    "studio": studio_items,
    "card": card_items,
    "modal": modal_items,
    "grid": grid_items,
}
