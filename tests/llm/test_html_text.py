"""Tests for HTML main text extraction. The pages and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings, strategies

from cartlake.llm.html_text import extract_main_text, page_text_report
from tests.llm.support import generate_prose, read_corpus_rows
from tests.support import assert_rows

ONE = generate_prose(1)
TWO = generate_prose(2)
NOISE = generate_prose(3, 300)
LINKS = "".join(
    f'<li><a href="/{i}">{generate_prose(i, 12)}</a></li>' for i in range(30)
)
MENU = '<div><a href="/">Home</a> <a href="/news">News</a></div>'
TITLE = "Budo kafi lemi"
HEAD = f"<title>{TITLE} | Site</title><body>"
HEADLINE = f"<h1>{TITLE}</h1>"
TEXT = f"<p>{ONE}</p><p>{TWO}</p>"
LONG_TEXT = f"<p>{NOISE}</p>" * 4
POSTS = f"<div><b>nobody</b><p>{NOISE}</p></div>" * 8


def test_extracts_exact_article_text_from_sample_pages(spark, corpus, sample_dir):
    def extract_article(page):
        article_html = re.search(
            "(?s)<article>(.*)</article>", page or "<article></article>"
        )[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = [
        *read_corpus_rows(sample_dir, "pages"),
        (None, None, None),
        (1, "", ""),
        (1, "", ""),
    ]
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in pages
    ]
    assert_rows(page_text_report(spark, corpus(pages=pages)), expected)


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{NOISE}</nav>",
        f"<header><p>{NOISE}</p></header>",
        f"<aside><p>{NOISE}</p></aside>",
        f"<form><p>{NOISE}</p><input></form>",
        f'<div class="cookie-notice"><p>{NOISE}</p></div>',
        f'<section id="readerComments"><article><p>{NOISE}</p></article></section>',
        f'<div style="display: none">{NOISE}</div>',
        f"<script>var p = '<p>{NOISE}</p>';</script><style>p {{}}</style><!-- <p>{NOISE} -->",
        f"<div><ul>{LINKS}</ul></div>",
        f"<div><h3>12 Comments</h3><p>{NOISE}</p></div>",
        f"<section><h2><span>Related posts:</span></h2><p>{NOISE}</p></section>",
    ],
)
def test_removes_boilerplate_around_and_inside_content(furniture):
    page = f"<body>{furniture}<div><p>{ONE}</p>{furniture}<p>{TWO}</p></div>{furniture}</body>"
    assert extract_main_text(page) == f"{ONE} {TWO}"


def test_selects_container_and_siblings_by_score_alone():
    page = f"""
        <div><div><a href="/">Home</a> Welcome</div></div>
        <div><h1>Title</h1><div><p>{ONE}<p>{ONE}<p>{ONE}<p>Short.</div><div>Buy now</div>
        <div><p>{TWO}</p></div></div><div><p>All of it ours</p></div>
    """
    assert extract_main_text(page) == f"Title {ONE} {ONE} {ONE} Short. {TWO}"


@pytest.mark.parametrize(
    "layout",
    [
        "{menu}<div>{headline}{text}</div><div>{posts}</div>",
        "<main><div>{headline}{text}</div><div>{posts}</div></main>",
        "<main><article>{headline}{text}</article><section>{long}</section></main>",
        "<div id=content><div class=post>{headline}{text}</div><div>{long}</div></div>",
        "<article>{headline}{text}<section><article>{long}</article></section></article>",
        "<article>{headline}{text}</article><h3>More</h3><article>{long}</article>",
        "<div>{headline}{text}<h3>8 Comments</h3>{long}<h3>Leave a reply</h3>Be kind.</div>",
        "<div>{headline}{text}<ol class=commentlist><li>{long}</ol></div><p id=pagefooter>End.",
        "<div class=c1>{headline}{text}</div><div class=c2><p>{one}</div><div class=c3>Site</div>",
        "<table><tr><td>{menu}<td>{headline}{text}<td>{one}<tr><td>Site</table>",
        "<div><h1>Site</h1><p>All the news.</div>{menu}<div><h2>{title}</h2>{text}</div>",
        "<div>{long}</div>{menu}<div><div>{headline}{text}</div></div>",
        "{menu}{headline}{text}<div>Made by nobody</div>",
        "<main><header>{headline}</header>{text}</main>",
        "<div><header>{headline}</header>{text}</div><div>Site</div>",
        "<div class=post><header>{headline}</header><div>{text}</div></div>",
        "<div><div class=top><h1><a href=/a>{title}</a></h1></div><div>{text}</div></div>",
    ],
)
def test_headline_distinguishes_article_from_surrounding_content(layout):
    parts = {
        "menu": MENU,
        "headline": HEADLINE,
        "title": TITLE,
        "text": TEXT,
        "one": ONE,
    }
    page = HEAD + layout.format(**parts, long=LONG_TEXT, posts=POSTS)
    assert extract_main_text(page) == f"{TITLE} {ONE} {TWO}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div class=a>{headline}<p>In short.<p>A photo.</div><div class=b>{long}</div></div>",
        "<div class=a>{headline}<p>In short.</div><div class=b>{long}</div>",
        "<div><div class=post-top>{headline}<p>In short.</div><div class=post-body>{text}</div>",
        "<div><div>{headline}</div><div><div>{long}</div><div>{menu}</div></div></div>",
        "<div><div>{headline}{text}</div><div>{section}{section}{section}</div></div>",
        "<div><div>{headline}{text}</div>{section}<section><h2>Last</h2><p>End.</section></div>",
        "<div><div>{headline}{text}</div><div><p>{one}</div></div>",
        "<div class=row><div>{headline}{long}</div></div><div class=row><div>End.</div></div>",
        "<div>{headline}<div>{noise} {noise} {noise}</div><div>End.</div></div>",
        "<div>{headline}{text}<h2>Comments</h2>{text}<h2>Loops</h2>{text}</div>",
        "<article>{headline}<article>{text}</article><article>{long}</article></article>",
        "<div>{headline}{text}<div class=commentary>{text}</div>{posts}</div>",
        "<div><div>{long}</div>{headline}<p>End.</p></div>",
        "{headline}{text}<div><h2>Code</h2></div><div><pre>x = 1</pre></div>",
    ],
)
def test_extracts_multipart_article_in_full(layout):
    parts = {
        "headline": HEADLINE,
        "text": TEXT,
        "long": LONG_TEXT,
        "one": ONE,
        "noise": NOISE,
    }
    section = f"<section><h2>Part</h2>{TEXT}</section>"
    body = layout.format(**parts, section=section, posts=POSTS, menu=MENU)
    assert extract_main_text(HEAD + body) == " ".join(
        re.sub("<[^>]*>", " ", body.replace(MENU, "")).split()
    )


def test_prefers_short_article_over_long_notice_before_headline():
    page = f"{HEAD}<div><p>{ONE}</div>{MENU}<div>{HEADLINE}<p>Short.</div>"
    assert extract_main_text(page) == f"{TITLE} Short."


def test_keeps_all_sections_of_long_article():
    page = f"""
        <div><h1>Title</h1><section><h2>First</h2><div>{f"<p>{ONE}" * 30}</div></section>
        <section><h2>Second</h2><div><p>{TWO}</div></section></div><div>Buy now</div>
    """
    assert extract_main_text(page) == " ".join(
        ["Title First", *[ONE] * 30, "Second", TWO]
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<header class="entry-header"><h1>Title</h1></header>', "Title"),
        (
            "<div><h2>Comments in code</h2><p>Use few.</p></div>",
            "Comments in code Use few.",
        ),
    ],
)
def test_keeps_article_content_resembling_boilerplate(markup, text):
    assert extract_main_text(f"<div>{markup}<p>{ONE}</p></div>") == f"{text} {ONE}"


def test_recognizes_cjk_punctuation():
    clauses = "一，二，三，四，五，六。"
    page = (
        f"<div><div><p>{clauses}</div><p>七。</div><div><div><p>{'八' * 20}</div></div>"
    )
    assert extract_main_text(page) == f"{clauses} 七。"


def test_keeps_short_sibling_only_if_it_is_a_sentence():
    page = f"<div><p>By nobody<div>{f'<p>{ONE}' * 3}</div><p>The end.</div>"
    assert extract_main_text(page) == f"{ONE} {ONE} {ONE} The end."


@pytest.mark.parametrize(
    "opening",
    [
        '<form><div class="sidebar-layout"><main>',
        '<div class="share-enabled"><article class="social">',
        '<body class="fixed-header"><div class="has-sidebar tag-cookies">',
    ],
)
def test_keeps_content_wrapper_with_boilerplate_tag_or_class(opening):
    page = f'<div id="comments">{NOISE}</div>{opening}<h1>Title</h1><p>{ONE}<aside>{NOISE}</aside>'
    assert extract_main_text(page) == f"Title {ONE}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;e&gt; &amp;amp; &#x1F600;&eacute;",
            "ab c d <e> &amp; 😀é",
        ),
        (
            "<article><header><h1>T</h1></header><ul><li>a<li>b</ul><tr><td>c<td>d",
            "T a b c d",
        ),
        ("<head><title>T</title><body></div><div>a<p>b</p>c</div>", "a b c"),
        ("<p>see <a href='/?a>b'>this</a> page</p>", "see this page"),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ('<p>cut <a href="/sho', "cut"),
        ("<p>a<!-->b<!--->c<!-- x --!>d, Q&A &amp", "abcd, Q&A &"),
        ("<header><h1>Site</h1></header><article> </article><footer>end</footer>", ""),
        (f"<![odd[ x ]]>a&#{'9' * 5_000};", "a\ufffd"),
    ],
)
def test_handles_block_elements_entities_and_malformed_markup(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize("opening", ["<a ", '<a b="', "</", "<!--", "<?"])
def test_drops_unterminated_markup_in_one_pass(opening):
    assert extract_main_text(f"<p>{ONE}{opening * 100_000}") == ONE


def test_parses_large_class_attribute_once():
    page = f'<div><div class="{"ab " * 50_000}"><p>{ONE}</div>{"<i></i>" * 50_000}<div>x</div>'
    assert extract_main_text(page) == ONE


def test_extracts_deeply_nested_and_long_pages_in_full():
    assert extract_main_text("<div><b>" * 30_000 + ONE) == ONE
    assert extract_main_text("<article>" + f"<p>{ONE}" * 10_000) == " ".join(
        [ONE] * 10_000
    )


@settings(database=None, deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from([*"<>/!&#[-\"'= a1;", "p", "div", "nav", "li"])
    )
)
def test_handles_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


TAGS = "a article body div h1 h2 header li main p section td title".split()
HTML_FRAGMENTS = [
    *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")),
    "<li class=post>",
    "Comments",
]


@settings(database=None, deadline=None, max_examples=500)
@given(
    strategies.lists(
        strategies.sampled_from([*HTML_FRAGMENTS, *["a", "b."] * 5]), min_size=10
    )
)
def test_handles_arbitrary_nesting_of_structural_tags(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_empty_table(spark, corpus):
    assert_rows(page_text_report(spark, corpus()), [])
