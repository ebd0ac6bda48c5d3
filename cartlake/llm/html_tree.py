"""HTML parsing into a flattened element tree and its text blocks."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
# Tags that represent the whole page. The synthetic root has an empty tag.
ROOT_TAGS = frozenset(("", "html", "body"))

_BLOCK_TAGS = PARAGRAPHS | frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header
    hgroup hr html main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Python rejects integer strings with thousands of digits; such values are not valid code points.
_OVERSIZED_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")
# Maps malformed comment delimiters that browsers accept to equivalents the parser supports.
_MALFORMED_COMMENT_FIXES = {
    "<![": "<! [",
    "<!-->": "<!---->",
    "<!--->": "<!---->",
    "--!>": "-->",
}
# Modifier classes describe an element's features or topic rather than its role.
_MODIFIER_CLASS_RE = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its class, id and role tokens (`names`) and its scoring statistics."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = None
    classes: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    chars: int = 0
    link_chars: int = 0
    prose_blocks: int = 0
    points: float = 0.0

    def __post_init__(self):
        if self.attributes:
            # Ignore a heading's id, which only repeats its text.
            name_attrs = (
                ("class", "role") if self.tag in HEADINGS else ("class", "id", "role")
            )
            attr_text = " ".join(self.attributes.get(name) or "" for name in name_attrs)
            self.names = frozenset(
                map(
                    str.lower,
                    _NAME_TOKEN_RE.findall(_MODIFIER_CLASS_RE.sub("", attr_text)),
                )
            )
            self.classes = frozenset((self.attributes.get("class") or "").split())

    @property
    def series(self) -> tuple:
        """Grouping key shared by siblings with the same markup."""
        return self.parent, self.tag, self.classes or self.names

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def lineage(self) -> Iterator["Element"]:
        """Yield the element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class TextRun:
    """A text fragment and its innermost `element`. Runs with the same `block_no` form one block."""

    text: str
    element: Element
    block: Element
    block_no: int
    is_link: bool


class TextBlock(NamedTuple):
    """The text between two block tags or line breaks, with whitespace collapsed to single spaces."""

    holder: Element
    text: str


def iter_blocks(runs: Iterable[TextRun]) -> Iterator[TextBlock]:
    """Group text runs into blocks and yield the non-empty ones."""
    for (_, block_element), block_runs in groupby(
        runs, attrgetter("block_no", "block")
    ):
        if text := " ".join("".join(run.text for run in block_runs).split()):
            yield TextBlock(block_element, text)


def with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


class PageTree(HTMLParser):
    """A parsed page with its `elements` (parents first) and decoded text `runs` in document order.

    Missing and unmatched end tags are tolerated. No recursion is used, so nesting depth is
    unlimited. As in a browser, an unterminated tag or comment consumes the rest of the page.
    """

    def __init__(self, html: str):
        super().__init__()
        root = Element("", {})
        self.elements, self.runs = [root], []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._block_no = 0
        for malformed, replacement in _MALFORMED_COMMENT_FIXES.items():
            html = html.replace(malformed, replacement)
        # The trailing space flushes buffered text. `close` would too, but it emits unterminated
        # markup as text and rescans the rest of the page for each `<` in it.
        self.feed(_OVERSIZED_CHARREF_RE.sub("\ufffd", html) + " ")

    @property
    def title(self) -> str:
        titles = iter_blocks(run for run in self.runs if run.element.tag == "title")
        return next((block.text for block in titles), "")

    def within(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match `predicate` and all their descendants."""
        matched = set()
        for element in self.elements:
            if element.parent in matched or predicate(element):
                matched.add(element)
        return matched

    def tally(
        self, runs: Iterable[TextRun], prose_blocks: Iterable[TextBlock] = ()
    ) -> None:
        """Recompute each subtree's character, link character and prose block counts."""
        for element in self.elements:
            element.chars = element.link_chars = element.prose_blocks = 0
        for run in runs:
            length = len(run.text.strip())
            run.element.chars += length
            run.element.link_chars += length * run.is_link
        for block in prose_blocks:
            block.holder.prose_blocks += 1
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.prose_blocks += element.prose_blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end("head")
            self._end("p")
            while self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open_blocks[-1].tag)
        elif tag == "a":
            self._end("a")
        self._block_no += tag in _BLOCK_TAGS or tag == "br"
        if tag not in _VOID_TAGS:
            element = Element(tag, dict(attrs), self._open[-1])
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._block_no += tag in _BLOCK_TAGS
        self._end(tag)

    def handle_data(self, data: str) -> None:
        is_link = self._open_tags["a"] > 0
        self.runs.append(
            TextRun(
                data, self._open[-1], self._open_blocks[-1], self._block_no, is_link
            )
        )

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag`, if there is one, and everything inside it."""
        open_count = self._open_tags.get(tag)
        while open_count and self._open_tags[tag] == open_count:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                self._open_blocks.pop()
                self._block_no += 1
