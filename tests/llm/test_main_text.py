"""Test main-text extraction on synthetic pages, including deliberately malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aqcast.llm.main_text import (
    ExtractionConfig,
    extract_main_text,
    extract_page_text,
    find_content_spans,
)
from tests.llm.texts import collect_column_by_id, make_prose, with_extra_columns

FIRST = make_prose(1, 80)
SECOND = make_prose(2, 50)
OTHER = make_prose(3, 70)
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(30)) + "</ul>"
)


def test_content_span_runs_from_text_density_rise_to_drop():
    lengths = [20, 0, 0, 0, 9, 0, 300, 0, 0, 5, 0, 0, 0, 80, 0, 0, 0, 100, 100]
    assert list(find_content_spans(lengths, ExtractionConfig())) == [(2, 10), (15, 19)]
    assert list(
        find_content_spans([4, 0, 0, 0, 3, 0, 0, 0, 4], ExtractionConfig())
    ) == [(0, 1), (6, 9)]


@pytest.mark.parametrize("indent", ["", "\n\n\n\n    "])
def test_text_density_finds_article_without_semantic_tags(indent):
    page = (
        f"<div>{MENU}</div><div><div>We store a little data. Is that fine?</div></div>"
        f"<div><h1>Rain</h1><p>{FIRST}</p><p>Yes.</p><ul><li>One<li>Two</ul><p>{SECOND}</p></div>"
        "<div><p>All rights kept by nobody, since the year 1900.</p></div>"
    )
    blocks = ["Rain", FIRST, "Yes.", "One", "Two", SECOND]
    assert extract_page_text(page.replace("><", f">{indent}<")) == "\n".join(blocks)


@pytest.mark.parametrize("box", ["div", "td"])
def test_excludes_untagged_comments_and_footers_after_density_drop(box):
    comments = "".join(f"<div><p>{make_prose(seed, 35)}</p></div>" for seed in range(9))
    article = f"<h1>Rain</h1><p>{FIRST}<section><h2 class=sub-header>Wind</h2><p>{SECOND}</section>"
    sections = [
        "A site about weather",
        article,
        "<a href=/>Home</a>",
        "Made by nobody",
        comments,
    ]
    page = "".join(f"<{box}>{content}</{box}>" for content in sections)
    assert extract_page_text(page) == "\n".join(["Rain", FIRST, "Wind", SECOND])


@pytest.mark.parametrize(
    "furniture",
    [
        f"<aside><p>{OTHER}</aside>",
        f"<footer>{OTHER}</footer>",
        f"<form><label>{OTHER}</label><textarea></form></textarea><button>Go</button></form>",
        f"<div class='x ad-slot'><div>{OTHER}</div>{OTHER}</div>",
        f"<section id=readerComments><article><p>{OTHER}</p></article></section>",
        f'<p class="cookie_notice">{OTHER}',
        f"<div style='display: none'>{OTHER}</div>",
        f'<SCRIPT>var a = "</p><p>{OTHER}";</script><style>p > a {{}}</style><!-- <p>{OTHER} -->',
        MENU,
    ],
)
@pytest.mark.parametrize("frame", ["article", "div"])
def test_removes_boilerplate_inside_article(frame, furniture):
    page = f"<title>No</title><{frame}><p>{FIRST}</p>{furniture}<p>End.</p></{frame}>"
    assert extract_page_text(page) == f"{FIRST}\nEnd."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; b &lt;p&gt; &#233;&#x41;&nbsp; c\n\td",
            "a &amp; b <p> éA c d",
        ),
        (
            "<p>un<b>bro</b>ken <a href='a>b'>link</a> 1 < 2<br>next",
            "unbroken link 1 < 2\nnext",
        ),
        (
            f"<article><h1>Hi</h1><p><b>A<br><p>bit</article><div>{OTHER}</div>",
            "Hi\nA\nbit",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Hi</h1>by me</header>Yes",
            "Hi\nYes",
        ),
        (
            f"<form><div class=has-sidebar><h1>Hi</h1><p>{FIRST}</div></form>",
            f"Hi\n{FIRST}",
        ),
        (
            "<p>one <span class=ad>Buy!</span>two</div></span><p>cut <a hre",
            "one two\ncut",
        ),
        ("<nav>Home</nav><article></article><footer>Bye</footer>", ""),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
    ],
    ids=range(8),
)
def test_handles_block_elements_entities_and_malformed_html(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<!--", "<script>", "<a b='", "<", "</b>", "<nav><h1>"]
)
def test_parses_repeated_malformed_markup_in_one_pass(unit):
    assert extract_page_text(f"<p>{FIRST}</p>{unit * 100_000}").startswith(FIRST)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p nav article h1 header a svg / &# = ' x".split() + [" "]
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_text_for_every_row(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    rows = list(enumerate([None, "", "plain", "plain", long_page]))
    pages = with_extra_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    texts = collect_column_by_id(extract_main_text(pages), "text")
    assert texts == ["", "", "plain", "plain", "\n".join([FIRST] * 5000)]
    assert extract_main_text(pages.limit(0)).isEmpty()
