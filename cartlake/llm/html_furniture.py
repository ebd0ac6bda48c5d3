"""Boilerplate removal for web pages, based on element tags, names and headings."""

import re
from collections.abc import Container, Iterator
from itertools import pairwise

from cartlake.llm.html_tree import (
    HEADINGS,
    ROOT_TAGS,
    Element,
    PageTree,
    TextRun,
    iter_blocks,
    with_ancestors,
)

ARTICLE_CLASS_NAMES = frozenset("article entry post story".split())

_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer head iframe label menu nav noscript object script
    select style svg template textarea title video""".split()
)
# Matched against an element's class, id or role: names as whole tokens, stems also as substrings.
_BOILERPLATE_NAMES = frozenset(
    """ad ads alert aside banner complementary consent contentinfo copyright dialog disclaimer foot
    gdpr logo masthead modal notice pagination popup promo rail related replies reply responses
    share sharing signup social subscribe toolbar topbar widget""".split()
)
_BOILERPLATE_STEM_RE = re.compile(
    r"""adsbygoogle | advert | breadcrumb | comment(?!ar[iy]|ator) | cookie | disqus | footer
    | menu\b | nav(?:bar|igation)?\b | newsletter | sidebar | sponsor""",
    re.VERBOSE,
)
_COMMENT_HEADING_PATTERN = (
    r"(?:reader |user )?comments?|replies|leave a (?:comment|reply)"
)
_ASIDE_HEADING_PATTERN = (
    r"related (?:articles|posts|stories)|advertisement|sponsored(?: content| links)?"
)
_BOILERPLATE_HEADING_RE = re.compile(
    rf"(?i)[\W0-9]*+(?:(?P<comments>{_COMMENT_HEADING_PATTERN})|{_ASIDE_HEADING_PATTERN})[\W0-9]*+"
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def has_article_markup(element: Element) -> bool:
    """Return whether the element's tag or an exact class name marks it as a complete article."""
    has_article_class = (
        element.tag not in ROOT_TAGS
        and not ARTICLE_CLASS_NAMES.isdisjoint(element.classes)
    )
    return element.tag == "article" or has_article_class


def remove_boilerplate(page: PageTree) -> Iterator[TextRun]:
    """Yield the text runs outside menus, page headers and footers, ads, forms and comments."""
    boilerplate_headings = _find_boilerplate_headings(page)
    comment_sections = _find_trailing_comments(page, boilerplate_headings)
    boilerplate = _find_boilerplate(
        page,
        announced=_containers_starting_with(page, boilerplate_headings).union(
            *comment_sections
        ),
    )
    comment_headings = {section[0] for section in comment_sections}
    truncated_parents = set()
    for run in page.runs:
        if run.block in comment_headings:
            truncated_parents.add(run.block.parent)
        if run.element not in boilerplate and run.element not in truncated_parents:
            yield run


def _find_boilerplate(page: PageTree, announced: set[Element]) -> set[Element]:
    """Return the elements flagged by tag, name or heading (`announced`), and their descendants.

    Form tags and boilerplate names or headings are ignored on article wrappers: elements that
    contain `main`, or the headline together with its `article` or most of the text. They are also
    ignored inside code blocks, where names are only used for syntax highlighting.
    """
    always_boilerplate = page.within(_is_always_boilerplate)
    page.tally(run for run in page.runs if run.element not in always_boilerplate)
    h1_ancestors = with_ancestors(node for node in page.elements if node.tag == "h1")
    wrappers = with_ancestors(
        node
        for node in page.elements
        if node.tag in ("html", "body", "main")
        or (
            node in h1_ancestors
            and (node.tag == "article" or node.chars > page.elements[0].chars / 2)
        )
    )
    in_article = page.within(lambda element: element.tag == "article")
    in_code_block = page.within(lambda element: element.tag in ("code", "pre"))
    article_header_candidates = in_article | (
        h1_ancestors & _find_article_context(page)
    )
    flagged = announced | (_find_nested_comments(page, in_article) - h1_ancestors)

    def is_likely_boilerplate(element: Element) -> bool:
        if element.parent in in_code_block or (
            element in wrappers and element.tag != "header"
        ):
            return False
        names = element.names | {element.tag}
        if (
            "header" in names
            and element not in article_header_candidates
            and names.isdisjoint(ARTICLE_CLASS_NAMES)
        ):
            return True
        has_boilerplate_name = not names.isdisjoint(_BOILERPLATE_NAMES) or any(
            map(_BOILERPLATE_STEM_RE.search, names)
        )
        return element.tag == "form" or element in flagged or has_boilerplate_name

    return always_boilerplate | page.within(is_likely_boilerplate)


def _is_always_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
        attributes.get("style") or ""
    )
    return element.tag in _BOILERPLATE_TAGS or bool(is_hidden)


def _find_article_context(page: PageTree) -> set[Element]:
    """Return the elements inside `main` or article markup, or sharing a container with a `p`."""
    containers = {node.parent for node in page.elements if node.tag == "p"}
    paragraph_siblings = (node for node in page.elements if node.parent in containers)
    in_main_content = page.within(
        lambda element: element.tag == "main" or has_article_markup(element)
    )
    return in_main_content | {
        node for node in paragraph_siblings if node.parent.tag not in ROOT_TAGS
    }


def _find_nested_comments(page: PageTree, in_article: set[Element]) -> set[Element]:
    """Find articles nested in one with its own paragraphs, the HTML convention for comments."""
    nested = page.within(
        lambda element: element.tag == "article" and element.parent in in_article
    )
    return (
        nested
        if any(node.tag == "p" and node.chars for node in in_article - nested)
        else set()
    )


def _find_boilerplate_headings(page: PageTree) -> dict[Element, re.Match]:
    subheading_tags = HEADINGS - {"h1"}
    heading_blocks = iter_blocks(
        run for run in page.runs if run.block.tag in subheading_tags
    )
    return {
        heading: match
        for heading, text in heading_blocks
        if (match := _BOILERPLATE_HEADING_RE.fullmatch(text))
    }


def _containers_starting_with(
    page: PageTree, headings: Container[Element]
) -> set[Element]:
    pairs = pairwise(page.elements[1:])
    return {
        container
        for container, first in pairs
        if first in headings and first.parent is container
    }


def _find_trailing_comments(
    page: PageTree, boilerplate_headings: dict[Element, re.Match]
) -> list[list[Element]]:
    """Return each comment heading with its following siblings, unless the article resumes later."""
    sections_by_parent = {}
    for element in page.elements:
        section = sections_by_parent.get(element.parent)
        if (
            section
            and element.tag == section[0].tag
            and element not in boilerplate_headings
        ):
            del sections_by_parent[element.parent]
        elif section:
            section.append(element)
        elif (
            element in boilerplate_headings
            and boilerplate_headings[element]["comments"]
        ):
            sections_by_parent[element.parent] = [element]
    return list(sections_by_parent.values())
