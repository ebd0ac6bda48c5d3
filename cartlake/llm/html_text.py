"""Main text extraction for web pages, based on scoring the element tree.

Boilerplate is removed first. Each text block is then scored by length and comma count, and the
score is propagated to its ancestors, which are penalised by their link density. Blocks before the
headline or outside its container are down-weighted. The highest-scoring container is kept, along
with any siblings that appear to belong to the same article.
"""

from collections import Counter
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from cartlake.llm.corpus import read_corpus
from cartlake.llm.html_furniture import (
    ARTICLE_CLASS_NAMES,
    has_article_markup,
    remove_boilerplate,
)
from cartlake.llm.html_tree import (
    HEADINGS,
    PARAGRAPHS,
    ROOT_TAGS,
    TextBlock,
    Element,
    PageTree,
    iter_blocks,
    with_ancestors,
)
from cartlake.llm.words import apply_text_udf

_ARTICLE_TAGS = frozenset(("article", "main"))
_PROSE_TAGS = PARAGRAPHS | {"blockquote", "dl", "ol", "ul"}
_LIST_TAGS = frozenset(("div", "ol", "section", "table", "ul"))
_STRUCTURE_TAGS = HEADINGS | {"li", "pre", "table"}
# Tokens in an element's class, id or role that mark it as the article, or as just its intro.
_ARTICLE_NAMES = ARTICLE_CLASS_NAMES | {"content", "main"}
_INTRO_NAMES = frozenset("head header headline hero intro lead title".split())
# Punctuation in Latin, Arabic and East Asian scripts.
_COMMAS = ",،，、"
_FULL_STOPS = tuple(".!?؟。！？")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_BEFORE_HEADLINE, _OUTSIDE_STORY = 0.1, 0.25
_ARTICLE_BONUS = 25
_SHORT_CHARS, _PARAGRAPH_CHARS = 25, 80
_MIN_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75


def main_text(html: Column | str) -> Column:
    """Extract a page's article text in document order, collapsing whitespace to single spaces.

    Null input and boilerplate-only pages return an empty string. Malformed HTML is tolerated.
    """
    return apply_text_udf(
        lambda html_bytes: extract_main_text(html_bytes.decode(errors="replace")),
        "string",
        html,
    )


def extract_main_text(html: str) -> str:
    """Extract the article text from a single page. See `main_text`."""
    page = PageTree(html)
    runs = list(remove_boilerplate(page))
    if not (blocks := list(iter_blocks(runs))):
        return ""
    page.tally(runs, filter(_is_prose, blocks))

    headline = _find_headline(page.title, blocks)
    _propagate_scores(page, blocks, headline)
    article_elements = _select_article_elements(
        page.elements, titled=with_ancestors([headline])
    )
    return " ".join(text for element, text in blocks if element in article_elements)


def _is_prose(block: TextBlock) -> bool:
    is_sentence = len(block.text) >= _PARAGRAPH_CHARS or block.text.endswith(
        _FULL_STOPS
    )
    return is_sentence and block.holder.tag not in HEADINGS


def _find_headline(title: str, blocks: list[TextBlock]) -> Element | None:
    """Return the longest main heading found in the page title, falling back to a unique `h1`."""
    h1_blocks = [block for block in blocks if block.holder.tag == "h1"]
    long_h2_blocks = [
        block
        for block in blocks
        if block.holder.tag == "h2" and len(block.text) > len(title) / 2
    ]
    if title_matches := [
        block for block in h1_blocks + long_h2_blocks if block.text in title
    ]:
        return max(title_matches, key=lambda block: len(block.text)).holder
    return (
        h1_blocks[0].holder if len({block.holder for block in h1_blocks}) == 1 else None
    )


def _find_headline_container(headline: Element) -> Element | None:
    """Return the innermost non-root element that contains both the headline and body text."""
    for element in headline.lineage():
        if element.tag in ROOT_TAGS:
            break
        is_intro = not _INTRO_NAMES.isdisjoint(element.names | {element.tag})
        if (
            element.prose_blocks >= (1 if has_article_markup(element) else 2)
            and not is_intro
        ):
            return element
    return None


def _propagate_scores(
    page: PageTree, blocks: list[TextBlock], headline: Element | None
) -> None:
    """Add each block's score to its container and, with decaying weights, to its ancestors.

    Scores do not propagate to ancestors of the headline container, which would otherwise rank
    highest by accumulating the scores of all their layout columns.
    """
    headline_container = headline and _find_headline_container(headline)
    headline_index = next(
        (i for i, block in enumerate(blocks) if block.holder is headline), 0
    )
    weights = (
        _outside_container_weights(headline_container, page, blocks)
        if headline_container
        else {}
    )
    excluded_ancestors = with_ancestors(
        [headline_container and headline_container.parent]
    )

    for i, (block_element, text) in enumerate(blocks):
        container = (
            block_element.parent if block_element.tag in PARAGRAPHS else block_element
        )
        n_commas = sum(map(text.count, _COMMAS))
        points = min(len(text) / _SHORT_CHARS, 1) + n_commas + min(len(text) / 100, 3)
        weight = min(
            weights.get(container, 1), _BEFORE_HEADLINE if i < headline_index else 1
        )
        for decay, element in zip(_ANCESTOR_WEIGHTS, container.lineage(), strict=False):
            if element is container or element not in excluded_ancestors:
                element.points += decay * weight * points


def _outside_container_weights(
    headline_container: Element, page: PageTree, blocks: list[TextBlock]
) -> dict[Element, float]:
    """Return score weights for the elements outside the headline container.

    The weight is zero inside user posts, and everywhere if the container has article markup.
    Siblings with the same markup as the container keep full weight, as the article may continue
    after an ad. This does not apply to table cells, whose siblings are separate layout columns.
    """
    inside = page.within(lambda element: element is headline_container)
    outside = [element for element in page.elements if element not in inside]
    if has_article_markup(headline_container):
        return dict.fromkeys(outside, 0)
    posts = _find_user_posts(blocks) - with_ancestors([headline_container]) - inside
    continuation_key = (
        headline_container.series if headline_container.tag != "td" else None
    )
    weights = {
        element: _OUTSIDE_STORY
        for element in outside
        if element.series != continuation_key
    }
    return weights | dict.fromkeys(page.within(posts.__contains__), 0)


def _find_user_posts(blocks: list[TextBlock]) -> set[Element]:
    """Find same-markup siblings with prose and a short line (e.g. a byline) but no section title."""
    with_byline, with_heading = set(), set()
    for block in blocks:
        ancestors = islice(block.holder.lineage(), len(_ANCESTOR_WEIGHTS))
        if not _is_prose(block) and (
            post := next((node for node in ancestors if node.prose_blocks), None)
        ):
            (
                with_heading if block.holder.tag in ("h1", "h2", "h3") else with_byline
            ).add(post)
    series_counts = Counter(post.series for post in with_byline - with_heading)
    return {
        post
        for post in with_byline - with_heading
        if series_counts[post.series] > 1 and post.tag != "p"
    }


def _base_score(element: Element) -> float:
    return element.points * (1 - element.link_density)


def _score(element: Element) -> float:
    has_article_hint = element.tag in _ARTICLE_TAGS or not element.names.isdisjoint(
        _ARTICLE_NAMES
    )
    return (element.points + _ARTICLE_BONUS * has_article_hint) * (
        1 - element.link_density
    )


def _select_article_elements(
    elements: list[Element], titled: set[Element]
) -> set[Element]:
    """Select the best container, related siblings and their descendants, excluding link lists.

    `titled` contains the headline and its ancestors.
    """
    top_candidate = max((node for node in elements if node.points), key=_score)
    container = _expand_container(top_candidate, elements, titled)
    article_roots = _with_siblings(container, elements, titled) | _find_intro(
        container, elements, titled
    )

    selected = set()
    captions = _find_page_captions(top_candidate, elements)
    for element in elements:
        is_menu = (
            element.tag in _LIST_TAGS and element.link_density > _MENU_LINK_DENSITY
        )
        is_eligible = element in titled or not (is_menu or element in captions)
        if is_eligible and (element in article_roots or element.parent in selected):
            selected.add(element)
    return selected


def _with_siblings(
    container: Element, elements: list[Element], titled: set[Element]
) -> set[Element]:
    """Return the container and related siblings, skipping earlier ones if it has the headline."""
    siblings = [node for node in elements if node.parent is container.parent]
    if container in titled:
        siblings = (
            []
            if has_article_markup(container)
            else siblings[siblings.index(container) :]
        )
    selected = {
        container,
        *(node for node in siblings if _is_continuation(container, node)),
    }
    section_keys = {node.series for node in selected if node.tag == "section"}
    return selected | {
        node for node in siblings if node.series in section_keys and node.points
    }


def _find_intro(
    container: Element, elements: list[Element], titled: set[Element]
) -> set[Element]:
    """Find a separate headline subtree that shares a wrapper with the container or is just before it."""
    if container in titled or not titled:
        return set()
    container_ancestors = with_ancestors([container])
    common_ancestor = next(node for node in container.lineage() if node in titled)
    branches = [node for node in elements if node.parent is common_ancestor]
    if common_ancestor.tag in ROOT_TAGS:
        branches = [
            branch
            for branch, next_branch in pairwise(branches)
            if next_branch in container_ancestors
        ]
    return titled.intersection(branches)


def _find_page_captions(
    top_candidate: Element, elements: list[Element]
) -> set[Element]:
    """Find `div`s without prose or structure that are siblings of paragraphs directly in the body."""
    children = [
        node
        for node in elements
        if node.parent is top_candidate and top_candidate.tag in ROOT_TAGS
    ]
    if not any(node.tag == "p" and node.prose_blocks for node in children):
        return set()
    structured = with_ancestors(
        node for node in elements if node.tag in _STRUCTURE_TAGS
    )
    return {
        node for node in children if node.tag == "div" and not node.prose_blocks
    } - structured


def _expand_container(
    candidate: Element, elements: list[Element], titled: set[Element]
) -> Element:
    """Return the enclosing `article` if any, otherwise the outermost ancestor with the same text.

    A `section` counts as having the same text if it only adds headings. A single prose block next
    to the headline is treated as a paragraph, regardless of its tag.
    """
    if articles := [node for node in candidate.lineage() if node.tag == "article"]:
        return next((node for node in articles if node in titled), articles[0])

    heading_chars = Counter()
    for element in elements:
        if element.tag in HEADINGS and element.parent.tag == "section":
            heading_chars[element.parent] += element.chars

    expanded = candidate
    has_paragraphs = any(
        node.parent is candidate and node.tag in PARAGRAPHS for node in elements
    )
    is_single_block = (
        candidate.prose_blocks == 1 and not has_paragraphs and candidate not in titled
    )
    if (
        is_single_block
        and candidate.parent in titled
        and candidate.parent.tag not in ROOT_TAGS
    ):
        expanded = candidate.parent
    for ancestor in candidate.lineage():
        if ancestor.chars - heading_chars[ancestor] == expanded.chars:
            expanded = ancestor
    expanded.points = max(expanded.points, candidate.points)
    return expanded


def _is_continuation(container: Element, sibling: Element) -> bool:
    if sibling.tag in HEADINGS:
        return sibling.link_density < _PROSE_LINK_DENSITY
    if container.tag in _ARTICLE_TAGS and sibling.tag != container.tag:
        return False
    if sibling.tag in _PROSE_TAGS:
        is_prose = sibling.chars >= _PARAGRAPH_CHARS or sibling.prose_blocks > 0
        return is_prose and sibling.link_density < _PROSE_LINK_DENSITY
    has_same_markup = sibling.series == container.series and bool(container.names)
    return has_same_markup or _base_score(sibling) >= _MIN_SIBLING_SCORE_RATIO * _score(
        container
    )


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length. Duplicate rows and null ids are preserved."""
    pages_df = read_corpus(spark, folder, "pages")
    texts_df = pages_df.select("page_id", "url", main_text("html").alias("text"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))
