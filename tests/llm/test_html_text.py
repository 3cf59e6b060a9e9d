"""Test main text extraction on synthetic layouts and against sample pages' article elements."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm.html_text import extract_text, extract_main_text
from playtrail.llm.queries import page_texts
from tests.llm.support import LONG_TEXT, random_text, select, with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows

ONE = random_text(60, 1)
TWO = random_text(45, 2)
OTHER = random_text(14, 3)
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>Oh.</p><h2>Part</h2><p>{TWO}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n{ONE}\nOh.\nPart\n{TWO}\nEnd."
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
BODY = ARTICLE.removeprefix("<h1>Title</h1>")
UNTITLED = ARTICLE.replace("h1", "h2")
TEASER = f'<article><h3><a href="/more">More</a></h3><p>{TWO}</p></article>'


def make_reader_comments(tag):
    """Build synthetic reader comments with no identifying class or id attribute."""
    byline = '<div><a href="/ann">ann</a> <time>2 May</time></div>'
    return "".join(
        f"<{tag}>{byline}<p>{text}</p></{tag}>" for text in (ONE, TWO, OTHER, ONE)
    )


PAGES = {
    "semantic tags": f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE}</article>
        <section id="comments"><article><p>{ONE} {TWO} {ONE}</p></article></section></main>
        <aside><p>{ONE}</p></aside><footer>{OTHER}</footer></body></html>""",
    "named boxes": f"""<div class="cookieNotice">{OTHER}</div><div class="page with-sidebar">
        <div id="story">{ARTICLE}</div><div class="side_bar sidebar"><p>{TWO}</p></div></div>""",
    "nameless boxes": f"""<div><ul>{LINKS}</ul></div><div>{OTHER}</div><div><div>{ARTICLE}</div>
        <div><div><b>ann</b><p>{OTHER}</p></div><div><b>bo</b><p>{TWO}</p></div></div></div>
        <div>{OTHER}</div>""",
    "a layout table": f"""<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<td><p>{OTHER}
        <tr><td>{OTHER}</table>""",
    "a form around everything": f"<form><ul>{LINKS}</ul><div>{ARTICLE}</div></form>",
    "no container": f"<ul>{LINKS}</ul>{ARTICLE}<div><p>Terms</p><p>Contact</p></div>",
    "inserts": f"""<article><header><h1>Title</h1></header><p>{ONE}</p><div class="ad">{OTHER}</div>
        <p>Oh.<script>var p = "</p><p>no";</script></p><form><p>{OTHER}</p><input></form>
        <h2>Part<span hidden>no <span>no</span> no</span></h2><!-- <p>no</p> --><ul>{LINKS}</ul>
        <p>{TWO}</p><p>End.</p></article>""",
    "sections": f"""<ul>{LINKS}</ul><h1>Title</h1><div class="part"><p>{ONE}</p><p>Oh.</p></div>
        <div>{OTHER}</div><div class="part"><h2>Part</h2><p>{TWO}</p><p>End.</p></div>""",
    "unclosed tags": f"<div><h1>Title</h1><p><b>{ONE}<br><p>Oh.<h2>Part</h2>{TWO}<br> <br>End.",
    "comments in the article": f"<article>{ARTICLE}<h3>4 voices</h3>{make_reader_comments('div')}</article>",
    "comments as a list": f"<main>{ARTICLE}<div><h3>4 voices</h3><ol>{make_reader_comments('li')}</ol></main>",
    "comments as articles": f"<div>{ARTICLE}</div><div>{make_reader_comments('article')}</div>",
    "longer text after the article": f"<h1>Title</h1><div>{BODY}</div><div>{f'<p>{ONE}' * 5}</div>",
    "one teaser": f"<div>{ARTICLE}</div>{TEASER}",
    "teasers": f"<main>{ARTICLE}<div>{TEASER * 3}</div></main>",
    "describing classes": f'<div class="has-sidebar"><div class="post tag-ads">{UNTITLED}</div>',
    "a marked wrapper and long comments": f"""<div class="sidebar-left">{ARTICLE}</div>
        <div class="comments"><p>{ONE} {ONE} {ONE}</p></div>""",
    "a header in the main element": f"<main><header><h1>Title</h1></header>{BODY}</main>",
    "a header of the entry": f'<div class="entry-header"><h1>Title</h1></div><div>{BODY}</div>',
    "the site as title": f"<div><h1>Site</h1><ul>{LINKS}</ul></div><div>{UNTITLED}</div>",
    "a main role": f'<div>{f"<p>{ONE}" * 3}</div><div role="main">{UNTITLED}</div>',
    "a nameless notice": f"<main><div><p>{TWO}</p><button>OK</button></div>{ARTICLE}</main>",
    "a site name with a motto": f"""<div><h1>Site</h1><p>{OTHER}</p><ul>{LINKS}</ul></div>
        <div><div><h1>Title</h1></div><div>{BODY}</div></div>""",
    "nameless banners": f"""<div>{ARTICLE}<div><a href="/buy"><img src="x"></a>{OTHER}</div>
        <div><a href="/buy">{OTHER}</a></div></div>""",
    "nameless inserts": f"""<div>{ARTICLE}<div><h3>Read on</h3><ul>{LINKS}</ul></div>
        <div>Share this with friends: <a href="/a">Mail</a> <a href="/b">Chat</a></div>
        <div><h4>Letter</h4><p>{OTHER}</p><form><input></form></div></div>""",
    "a lower heading that names the page": f"""<title>Title | Site</title><div>{UNTITLED}</div>
        <div>{f"<p>{ONE}" * 5}</div>""",
    "a heading's anchor": ARTICLE.replace("<h2>", '<h2 id="related-work">'),
}


@pytest.mark.parametrize("style", PAGES)
def test_extracts_article_text(style):
    assert extract_main_text(PAGES[style]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "part",
    [
        "<li><p><b>{}</b></p><p>{}</p></li>",
        "<div><p><b>{}</b></p><p>{}</p></div>",
        '<section><h2><a href="#step">{}</a></h2><p>{}</p></section>',
        "<div><p>{}</p><pre>{}</pre><button>Copy</button></div>",
    ],
)
def test_repeated_article_sections_are_not_treated_as_comments(part):
    page = f"<article>{ARTICLE}{part.format('Step', OTHER) * 2}</article>"
    assert extract_main_text(page) == EXPECTED_TEXT + f"\nStep\n{OTHER}" * 2


def test_short_article_with_links_is_not_treated_as_site_header():
    page = f"<div><h1>Title</h1><p>{TWO}</p><ul>{LINKS}</ul></div><div><p>{ONE}<p>{ONE}</div>"
    assert extract_main_text(page) == f"Title\n{TWO}"


def test_keeps_posts_quoted_in_article():
    assert OTHER in extract_main_text(
        f"<article>{ARTICLE}{make_reader_comments('div')}<p>{TWO}</p></article>"
    )


def test_keeps_posts_when_page_has_no_other_content():
    assert OTHER in extract_main_text(
        f"<article><h1>Title</h1>{make_reader_comments('div')}</article>"
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> A &amp;amp; B&nbsp;&#233;\n\t&lt;i&gt; in<i>li</i>ne<br><a href=x>link</a>. </p>"
    assert extract_main_text(page) == "A &amp; B é <i> inline link."


def test_boilerplate_only_page_yields_empty_text():
    assert extract_main_text(f"<ul>{LINKS}</ul><footer>{OTHER}</footer>") == ""


def test_handles_deeply_nested_markup():
    assert extract_main_text("<div><b>" * 20_000 + ONE) == ONE
    assert set(
        extract_main_text(f'<div class="a"><p>{OTHER}</p>' * 20_000).splitlines()
    ) == {OTHER}


@pytest.mark.parametrize(
    "markup", ["<a ", '<a href="/cut', "<!--", "<!-- >", "</p", "<?"]
)
def test_drops_unterminated_markup(markup):
    assert extract_main_text(f"<p>{ONE}{markup * 50_000}") == ONE


def test_keeps_text_after_unclosed_attribute_quote():
    assert extract_main_text(f'<p>{ONE} <b class="x>{TWO}</b></p>') == f"{ONE} {TWO}"


def test_decodes_very_long_numeric_character_references():
    assert (
        extract_main_text(f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000};")
        == "A \ufffd \ufffd"
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> </body> <nav> <td> </a> <br> <![x[ <!-- <svg> & < text".split()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, " ", "<a href=x>", "<i hidden>", "</i>"]),
        max_size=20,
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (None, "plain"),
        (3, f"<p>{LONG_TEXT}"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, html string", pages)
    )
    actual = extract_text(pages_df.selectExpr("*", "7 AS text")).select(
        "page_id", "text"
    )
    assert_same_rows(rows(actual), [(1, ""), *pages[1:4], (3, LONG_TEXT)])
    assert rows(extract_text(pages_df.limit(0))) == []


def test_matches_article_elements_on_sample_data(spark, large_dir):
    expected = []
    for page_id, url, page in select(large_dir, "SELECT page_id, url, html FROM pages"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(rows(page_texts(spark, large_dir)), expected)
