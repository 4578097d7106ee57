"""Test main-text extraction on synthetic pages whose tags and classes do not identify the article."""

import pytest

from aqcast.llm.main_text import extract_page_text
from tests.llm.texts import make_prose

HEADLINE = "Rain over the hills"
PARAGRAPHS = [
    make_prose(seed, n_words) for seed, n_words in enumerate([45, 30, 6, 60, 12, 25])
]
COMMENTS = [make_prose(20 + i, n_words) for i, n_words in enumerate([90, 15, 120])]


def box(css_class: str, *children: str) -> str:
    return f"<div class={css_class}>{''.join(children)}</div>"


def render_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def make_article_layouts(headline: str) -> dict[str, str]:
    first = render_paragraphs(PARAGRAPHS[:4])
    second = render_paragraphs(PARAGRAPHS[4:])
    return {
        "flat": headline + first + second,
        "own head": box("b1", headline) + box("b2", first, second),
        "sections": headline + box("b2", first) + box("b2", second),
        "wrapped": headline
        + "".join(box("b2", f"<p>{text}</p>") for text in PARAGRAPHS),
        "no paragraph tags": headline + "".join(box("b2", text) for text in PARAGRAPHS),
        "interrupted": headline
        + first
        + box("b3", box("b4", make_prose(30, 20)))
        + second,
    }


def render_page(article: str, nest_comments: bool) -> str:
    comments = "".join(
        box("c1", render_paragraphs(["Someone, 3 May", text])) for text in COMMENTS
    )
    main = (
        box("m", article, comments)
        if nest_comments
        else box("m", article) + box("c", comments)
    )
    return "".join(
        [
            f"<title>{HEADLINE} | The Weather Site</title><body>",
            box("t", "<h1>The Weather Site</h1><p>All about clouds</p>"),
            box("n", render_paragraphs([make_prose(40, 80)])),
            box(
                "w",
                main,
                box("s", "<h3>About us</h3>", render_paragraphs([make_prose(41, 100)])),
            ),
            render_paragraphs([make_prose(42, 30)]),
        ]
    )


@pytest.mark.parametrize("remarks_inside", [False, True])
@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize("layout", make_article_layouts(""))
def test_extracts_full_article_without_boilerplate(layout, heading, remarks_inside):
    article = make_article_layouts(f"<{heading}>{HEADLINE}</{heading}>")[layout]
    assert extract_page_text(render_page(article, remarks_inside)).split("\n") == [
        HEADLINE,
        *PARAGRAPHS,
    ]


def test_keeps_body_when_summary_follows_headline():
    summary = make_prose(1, 50)
    body = [make_prose(2, 40), make_prose(3, 40)]
    page = box("a", f"<h1>{HEADLINE}</h1><p>{summary}</p>") + box(
        "b", render_paragraphs(body)
    )
    assert extract_page_text(page).split("\n") == [HEADLINE, summary, *body]


def test_excludes_other_articles_on_page():
    other_articles = "".join(
        f"<article><h3>More</h3><p>{text}</p></article>" for text in COMMENTS
    )
    page = f"<article><h1>{HEADLINE}</h1>{render_paragraphs(PARAGRAPHS[:2])}{other_articles}</article>{other_articles}"
    assert extract_page_text(page).split("\n") == [HEADLINE, *PARAGRAPHS[:2]]


def test_keeps_all_content_spans_when_headline_is_missing():
    page = box("a", render_paragraphs(PARAGRAPHS[:2])) + box(
        "b", render_paragraphs(PARAGRAPHS[2:])
    )
    assert (
        extract_page_text(page + box("c", "<p>The end</p>")).split("\n") == PARAGRAPHS
    )


def test_site_name_is_not_used_as_headline_in_uniform_containers():
    article = f"<h1>{HEADLINE}</h1>{render_paragraphs(PARAGRAPHS)}"
    sections = [
        "<h1>The Weather Site</h1>",
        article,
        render_paragraphs([make_prose(5, 300)]),
    ]
    page = "".join(f"<div>{content}</div>" for content in sections)
    assert extract_page_text(page).split("\n") == [HEADLINE, *PARAGRAPHS]


def test_keeps_full_tagged_article_across_containers():
    first_section = box("a", f"<h1>{HEADLINE}</h1>", render_paragraphs(PARAGRAPHS[:4]))
    rest = [
        box(css_class, f"<p>{text}</p>")
        for css_class, text in zip("bc", PARAGRAPHS[4:])
    ]
    page = f"<article>{first_section}{rest[0]}<article><p>Well said!</p></article>{rest[1]}</article>"
    assert extract_page_text(page).split("\n") == [HEADLINE, *PARAGRAPHS]


def test_keeps_all_sections_when_each_has_a_headline():
    sections = [["One", *PARAGRAPHS[:2]], ["Two", *PARAGRAPHS[2:]]]
    page = "".join(
        box("a", f"<h1>{headline}</h1>", render_paragraphs(texts))
        for headline, *texts in sections
    )
    assert extract_page_text(page).split("\n") == sections[0] + sections[1]


def test_ignores_preceding_headline_when_article_has_own_heading():
    sections = [
        "<h1>The Weather Site</h1>",
        f"<h2>{HEADLINE}</h2>{render_paragraphs(PARAGRAPHS)}",
        "The end",
    ]
    page = "".join(f"<div>{content}</div>" for content in sections)
    assert extract_page_text(page).split("\n") == [HEADLINE, *PARAGRAPHS]


@pytest.mark.parametrize("heading", ["", "<h3>More</h3>", "<h1>More</h1>"])
@pytest.mark.parametrize("frame", ["main", "div"])
def test_prefers_main_content_over_tagged_teasers(frame, heading):
    body = make_prose(1, 180)
    teasers = "".join(
        f"<article>{heading}<p>{make_prose(seed, 55)}</p></article>" for seed in (2, 3)
    )
    page = f"<{frame}><h1>{HEADLINE}</h1><p>{body}</p></{frame}>{teasers}"
    assert extract_page_text(page).split("\n") == [HEADLINE, body]


@pytest.mark.parametrize("n_leads", [1, 2])
@pytest.mark.parametrize(
    "layout",
    [
        "<main>{head}<article>{body}</article></main>",
        "<div>{head}</div><article>{body}</article>",
        "<article>{head}</article><div>{body}</div>",
    ],
)
def test_keeps_lead_and_body_when_only_one_is_tagged(layout, n_leads):
    leads = [make_prose(50 + i, 20) for i in range(n_leads)]
    head = f"<h1>{HEADLINE}</h1>{render_paragraphs(leads)}"
    page = layout.format(head=head, body=render_paragraphs(PARAGRAPHS))
    assert extract_page_text(page).split("\n") == [HEADLINE, *leads, *PARAGRAPHS]


@pytest.mark.parametrize("frame", ["article", "main"])
@pytest.mark.parametrize("layout", ["flat", "own head", "sections", "wrapped"])
def test_selects_tagged_article_among_content_spans(layout, frame):
    article = (
        f"<{frame}>{make_article_layouts(f'<h1>{HEADLINE}</h1>')[layout]}</{frame}>"
    )
    assert extract_page_text(render_page(article, True)).split("\n") == [
        HEADLINE,
        *PARAGRAPHS,
    ]
