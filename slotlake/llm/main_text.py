"""Extract the main text of web pages by scoring their element trees.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors.
Each container's score is discounted by its link density, the fraction of its text inside links.
The best container is kept, along with any siblings that appear to continue the same article.

Names such as ``sidebar`` or ``related`` only down-weight their contents, so the article is found
regardless of how its wrappers are named. Within the article, an element is dropped if its name
clearly marks it as boilerplate, or if its name is ambiguous and it has little prose. Paragraphs
that are kept retain all their words.

Each page is parsed once, without recursion, so the cost is linear regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.llm.batches import with_text_metrics
from slotlake.operators.markup import shorten_char_refs

# Tags grouped by their role in HTML.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd address caption figcaption summary".split()
)
_GROUPING_TAGS = frozenset(
    "ul ol dl blockquote figure hgroup table thead tbody tfoot tr".split()
)
_CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav search
    section td th""".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | {"hr"}
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())

# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Keywords in a class, id or role that indicate user comments, other boilerplate, or main content.
# The ambiguous keywords are just as common on elements that belong to the article.
_COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | frozenset(
    """ad ads adsense advert advertisement advertising adverts alertdialog aside banner breadcrumb
    breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer footer
    gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo sidebar signup sponsor sponsored subscribe toolbar topbar""".split()
)
_AMBIGUOUS_KEYWORDS = frozenset(
    """alert discussion foot overlay recommended related search share sharing side skip social
    widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())

_IDENTIFIER_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LAYOUT_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)-\S*|\S*-(?:open|closed|enabled|disabled)(?!\S))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMA = re.compile("[,\u060c\u3001\uff0c]")

# Fractions of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
# Score multipliers for text inside an element with an ambiguous or a boilerplate name.
_AMBIGUOUS_WEIGHT = 0.25
_BOILERPLATE_WEIGHT = 0.02
# Unweighted score that an element with a boilerplate name must exceed to count as the article.
_MISLABELLED_ARTICLE_SCORE = 10
_MAX_PARALLEL_BRANCH_DEPTH = 3
_BULK_FACTOR = 4
_CONTENT_BONUS = 2.0
_TITLED_ARTICLE_BONUS = 20.0
_SIBLING_SCORE_RATIO = 0.2
_SIBLING_CHARS = 80
_SIBLING_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each row's ``html``, and its length as ``n_chars``.

    Both overwrite existing columns of the same name and depend only on the page itself. The text
    has one line per block, in document order; ``<br>`` also ends a block. It is empty if the page
    is null, empty or has no article. Malformed and truncated markup is parsed on a best-effort
    basis. Ties between containers go to the first one. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {"text": [main_text(html or "") for html in html_batch.to_pylist()]}

    extracted = with_text_metrics(pages, "html", extract_batch, "text string")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    page = _ParsedPage(html)
    _assign_weights(page.elements)
    blocks = [block for block in page.blocks if block.element.weight]
    if not blocks:
        return ""
    _score_elements(page.elements, blocks)
    top_candidate = max(
        page.elements, key=lambda element: (element.score, element.points)
    )
    threshold = (
        top_candidate.weight * _MISLABELLED_ARTICLE_SCORE
        if top_candidate.weight <= _BOILERPLATE_WEIGHT
        else 0
    )
    if top_candidate.score <= threshold:
        return ""
    content_root = _expand_top_candidate(page.elements, top_candidate)
    _mark_main_content(page.elements, content_root, top_candidate)
    content_blocks = [block for block in blocks if block.element.is_kept]
    # Drop trailing headings outside the article, as they belong to content that was excluded.
    ancestors = {
        node
        for node in top_candidate.lineage()
        if node is not top_candidate and node.tag != "article"
    }
    while (
        content_blocks
        and content_blocks[-1].element.tag in _HEADING_TAGS
        and content_blocks[-1].element.parent in ancestors
    ):
        content_blocks.pop()
    return "\n".join(block.text for block in content_blocks)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    names: frozenset[str] = frozenset()
    css: str | None = None
    id_words: frozenset[str] = frozenset()
    heading: str | None = None
    # own_weight comes from the element's tag and names; weight also includes its ancestors'.
    own_weight: float = 1.0
    weight: float = 1.0
    is_kept: bool = False
    in_article: bool = False
    holds_article: bool = False
    holds_main: bool = False
    all_chars: int = 0
    chars: int = 0
    prose_chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0.0
    # Maximum score of the element and its descendants.
    peak: float = 0.0

    def lineage(self) -> Iterator[_Element]:
        """Yield the element itself, followed by its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def is_named_content(self) -> bool:
        return self.tag in ("article", "main") or not self.names.isdisjoint(
            _CONTENT_KEYWORDS
        )

    @property
    def score(self) -> float:
        bonus = _CONTENT_BONUS if self.is_named_content else 1
        if self.tag == "article" and self.holds_article:
            bonus = _TITLED_ARTICLE_BONUS
        return self.points * bonus * (1 - self.link_density)


@dataclass
class _TextBlock:
    element: _Element
    text: str
    chars: int
    link_chars: int


class _ParsedPage(HTMLParser):
    """A page parsed into elements (parents first) and visible text blocks (in document order)."""

    def __init__(self, html: str) -> None:
        super().__init__()
        root = _Element("body", None)
        self.elements: list[_Element] = [root]
        self.blocks: list[_TextBlock] = []
        # Stack of open tags, as (tag name, enclosing block element, whether its text is visible).
        self._open: list[tuple[str, _Element, bool]] = [("", root, True)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = 0
        # Depths of open inline boilerplate elements, and whether the block has text outside them.
        self._inline_furniture: list[int] = []
        self._has_own_text = False

        self.feed(shorten_char_refs(html))
        # If the page is truncated inside a tag or comment, close() would emit that markup as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        self._end_implied(tag)
        _, element, is_visible = self._open[-1]
        if is_visible and (tag in _BLOCK_TAGS or tag == "br"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_visible = (
            is_visible and tag not in _IGNORED_TAGS and not _is_hidden(attributes)
        )
        names = _words(
            " ".join(attributes.get(name, "") for name in ("class", "role", "itemprop"))
        )
        if tag in _BLOCK_TAGS:
            id_words = _words(attributes.get("id", ""))
            element = _Element(tag, element, names, attributes.get("class"), id_words)
            self.elements.append(element)
        elif not (
            names.isdisjoint(_BOILERPLATE_KEYWORDS) or self._innermost(("pre", "code"))
        ):
            self._inline_furniture.append(len(self._open))
        element.links += tag == "a"
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, is_visible))

    def handle_endtag(self, tag: str) -> None:
        if depth := self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,)):
            _, element, is_visible = self._open[depth]
            if tag in _BLOCK_TAGS or not is_visible or element is self._open[-1][1]:
                self._close(depth)
            else:
                # Misnested tags: closing an inline element inside a later block leaves it open.
                self._depths[tag].pop()
                self._open[depth] = ("", element, is_visible)
                self._end_inline_furniture(depth)
        elif tag in ("p", "br"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._text.append(data)
            self._has_own_text |= not (self._inline_furniture or data.isspace())
            if self._depths["a"]:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class rejects most such markup."""
        return self.parse_bogus_comment(i, report)

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _end_implied(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._depths["p"]:
            if (depth := self._depths["p"][-1]) > self._innermost(_IGNORED_TAGS):
                self._close(depth)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) > self._innermost(scope_tags):
                self.handle_endtag(self._open[depth][0])

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, _, is_visible = self._open[-1]
            if is_visible and tag in _BLOCK_TAGS:
                self._end_block()
            if tag:
                self._depths[tag].pop()
            self._open.pop()
        self._end_inline_furniture(depth)

    def _end_inline_furniture(self, depth: int) -> None:
        while self._inline_furniture and self._inline_furniture[-1] >= depth:
            self._inline_furniture.pop()

    def _end_block(self) -> None:
        if self._has_own_text and (words := "".join(self._text).split()):
            text, element = " ".join(words), self._open[-1][1]
            self.blocks.append(
                _TextBlock(element, text, len(text) - len(words) + 1, self._link_chars)
            )
            element.all_chars += len(text)
            if element.tag in _HEADING_TAGS:
                element.heading = text
        self._text, self._link_chars, self._has_own_text = [], 0, False


def _words(names: str) -> frozenset[str]:
    """Tokenize a class, id or role, ignoring modifier classes such as ``has-sidebar``."""
    if not names.strip():
        return frozenset()
    return frozenset(
        word.lower() for word in _IDENTIFIER_TOKEN.findall(_LAYOUT_CLASS.sub("", names))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or ("style" in attributes and _HIDDEN_STYLE.search(attributes["style"]))
    )


def _assign_weights(elements: list[_Element]) -> None:
    """Down-weight menus, ads, comments and other boilerplate, which may contain the most prose."""
    for element in reversed(elements[1:]):
        parent = element.parent
        element.holds_article |= element.tag in ("h1", "main")
        parent.holds_article |= element.holds_article
        element.holds_main |= element.tag == "main"
        parent.holds_main |= element.holds_main
        parent.heading = element.heading or parent.heading
        parent.all_chars += element.all_chars
    for element in elements[1:]:
        if element.id_words and not _is_heading_anchor(element):
            element.names |= element.id_words
        element.in_article = (
            element.parent.in_article or element.parent.is_named_content
        )
        element.own_weight = _get_base_weight(
            element, 2 * element.all_chars > elements[0].all_chars
        )
        element.weight = element.own_weight * element.parent.weight


def _is_heading_anchor(element: _Element) -> bool:
    """Return whether the id is just a heading anchor, which does not indicate a role."""
    if element.tag != "section" and "section" not in element.names:
        return element.tag in _HEADING_TAGS
    heading_words = _words((element.heading or "").lower())
    return element.id_words <= heading_words - _COMMENT_KEYWORDS


def _get_base_weight(element: _Element, contains_most_text: bool) -> float:
    parent, names = element.parent, element.names
    if element.tag in _BOILERPLATE_TAGS:
        return 0.0
    if element.holds_main or (element.holds_article and contains_most_text):
        return 1.0
    if element.tag == "header" or "header" in names:
        is_in_content = element.in_article or parent.tag == "section"
        is_subheading = not (
            element.holds_article or element.links or parent.tag == "body"
        )
        if not (element.heading and (is_in_content or is_subheading)):
            return _BOILERPLATE_WEIGHT
    if element.tag == "form":
        return (
            _AMBIGUOUS_WEIGHT
            if element.heading and contains_most_text
            else _BOILERPLATE_WEIGHT
        )
    if not names.isdisjoint(_BOILERPLATE_KEYWORDS):
        class_words = map(_words, (element.css or "").split())
        has_content_class = any(
            len(words) > 1 and words <= _CONTENT_KEYWORDS for words in class_words
        )
        return _AMBIGUOUS_WEIGHT if has_content_class else _BOILERPLATE_WEIGHT
    return 1.0 if names.isdisjoint(_AMBIGUOUS_KEYWORDS) else _AMBIGUOUS_WEIGHT


def _score_elements(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    for block in blocks:
        container = block.element
        container.chars += block.chars
        container.link_chars += block.link_chars
        if container.tag not in _HEADING_TAGS:
            container.prose_chars += block.chars
        text_length = len(block.text)
        points = (1 + len(_COMMA.findall(block.text))) * min(
            text_length / _FULL_PARAGRAPH_CHARS, 1
        )
        points = (points + min(text_length / 100, 3)) * container.weight
        if container.tag in _PARAGRAPH_TAGS:
            container = container.parent
        for ancestor_weight, ancestor in zip(
            _ANCESTOR_SCORE_WEIGHTS, container.lineage()
        ):
            ancestor.points += ancestor_weight * points
    for element in reversed(elements[1:]):
        parent = element.parent
        element.peak = max(element.peak, element.score)
        parent.peak = max(parent.peak, element.peak)
        if element.own_weight > _BOILERPLATE_WEIGHT:
            parent.chars += element.chars
            parent.prose_chars += element.prose_chars
            parent.link_chars += element.link_chars
            parent.links += element.links


def _expand_top_candidate(
    elements: list[_Element], top_candidate: _Element
) -> _Element:
    """Expand the top candidate to the content root, whose siblings may also be kept.

    This is the enclosing ``article`` element, if there is one. Otherwise it is the branch where the
    candidate diverges from a high-scoring element with the same structure, plus any wrappers that
    add no prose. A list or blockquote is expanded to its container.
    """
    article = next(
        (element for element in top_candidate.lineage() if element.tag == "article"),
        None,
    )
    content_root = article or _find_parallel_branch(elements, top_candidate)
    while content_root.parent and content_root.tag != "article":
        adds_prose = content_root.parent.prose_chars != content_root.prose_chars
        adds_second_heading = (
            content_root.heading and content_root.parent.chars > content_root.chars
        )
        if content_root.tag in _CONTAINER_TAGS and (adds_prose or adds_second_heading):
            break
        content_root = content_root.parent
    content_root.peak = top_candidate.score
    return content_root


def _find_parallel_branch(
    elements: list[_Element], top_candidate: _Element
) -> _Element:
    """Return the highest ancestor whose sibling has a high-scoring container at the same path."""
    path = list(islice(top_candidate.lineage(), _MAX_PARALLEL_BRANCH_DEPTH + 1))
    branch_level = 0
    for candidate in elements:
        if (
            candidate.tag == top_candidate.tag
            and candidate.score >= _SIBLING_SCORE_RATIO * top_candidate.score
        ):
            for level, (node, other_node) in enumerate(zip(path, candidate.lineage())):
                if node is other_node:
                    branch_level = max(branch_level, level - 1)
                if node is other_node or (node.tag, node.css) != (
                    other_node.tag,
                    other_node.css,
                ):
                    break
    return path[branch_level]


def _mark_main_content(
    elements: list[_Element], content_root: _Element, top_candidate: _Element
) -> None:
    """Mark the content root and its related siblings as kept, excluding boilerplate inside them."""
    top_lineage = set(top_candidate.lineage())
    for element in elements:
        if element is content_root:
            element.is_kept = True
        elif element.parent is content_root.parent:
            element.is_kept = _is_content(element) and _is_article_continuation(
                element, content_root
            )
        elif element.parent and element.parent.is_kept:
            element.is_kept = element in top_lineage or _is_content(element)


def _is_content(element: _Element) -> bool:
    """Return whether a descendant or sibling of the content root belongs to the main text."""
    if element.own_weight == _AMBIGUOUS_WEIGHT:
        has_prose = element.prose_chars >= _SIBLING_CHARS or bool(
            element.heading and not element.links
        )
        return has_prose and element.link_density <= _SIBLING_LINK_DENSITY
    if element.own_weight == _BOILERPLATE_WEIGHT:
        # An element named like ``content-sidebar-wrap`` with nearly all the prose is the body.
        has_most_prose = element.prose_chars > _BULK_FACTOR * max(
            element.parent.prose_chars, _SIBLING_CHARS
        )
        return (
            has_most_prose
            and element.is_named_content
            and element.names.isdisjoint(_COMMENT_KEYWORDS)
        )
    is_menu = element.links > 1 and element.link_density >= _MENU_LINK_DENSITY
    return element.own_weight == 1 and (element.tag in _PARAGRAPH_TAGS or not is_menu)


def _is_article_continuation(sibling: _Element, content_root: _Element) -> bool:
    """Return whether a sibling of the content root continues the same article."""
    if sibling.link_density > _SIBLING_LINK_DENSITY:
        return False
    # Being a sibling is a weak signal for direct children of <body>.
    has_shared_wrapper = content_root.parent.parent is not None
    if sibling.holds_article and not content_root.holds_article:
        return (
            sibling.tag == "h1"
            or has_shared_wrapper
            or _is_high_scoring_sibling(sibling, content_root)
        )
    if content_root.tag in ("article", "main"):
        return sibling.tag == content_root.tag and _is_high_scoring_sibling(
            sibling, content_root
        )
    if sibling.tag not in _CONTAINER_TAGS:
        return (
            has_shared_wrapper
            or sibling.tag in _HEADING_TAGS
            or sibling.chars >= _SIBLING_CHARS
        )
    has_same_tag_and_class = bool(content_root.css) and (sibling.tag, sibling.css) == (
        content_root.tag,
        content_root.css,
    )
    return has_same_tag_and_class or _is_high_scoring_sibling(sibling, content_root)


def _is_high_scoring_sibling(sibling: _Element, content_root: _Element) -> bool:
    return sibling.peak >= _SIBLING_SCORE_RATIO * content_root.peak
