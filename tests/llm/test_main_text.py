"""Tests for main text extraction from web pages. All test pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm.main_text import extract_main_text, extract_page_text
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df

FIRST_PARAGRAPH = "The river rose in the night, slowly at first, and by morning the fields, the lane and the mill were flooded."
SECOND_PARAGRAPH = "Nobody was hurt, although two families, their dogs and a goat had to be fetched by boat."
UNRELATED_TEXT = "Unrelated words, with commas, many commas, and of some length, so that they earn as many points as prose."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> <li> <td> <svg> <h1> <nav> <![ <! </ &# x , <article>".split()
HTML_FRAGMENTS += ["<header>", "<form>", "<main>", "<div class=sidebar>", "Comments"]
LINKS_HTML = "".join(f'<li><a href="/{n}">{UNRELATED_TEXT}</a></li>' for n in range(9))


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{UNRELATED_TEXT * 9}</p></{tag}>"
            for tag in ("nav", "header", "footer", "aside", "form", "noscript")
        ),
        *(
            f'<div class="{name}"><p>{UNRELATED_TEXT * 9}</p></div>'
            for name in ("ad", "cookie-notice", "leftSidebar")
        ),
        *(
            f'<div id="{name}"><p>{UNRELATED_TEXT * 9}</p></div>'
            for name in ("commentlist", "cookiebanner", "disqus_thread")
        ),
        f'<ins class="adsbygoogle">{UNRELATED_TEXT}</ins><div aria-label="Advertisement">{UNRELATED_TEXT}</div><p role="search">Find</p>',
        f"<aside><header><h1>{UNRELATED_TEXT}</h1></header></aside>",
        f'<section id="comments"><article class="post"><p>{UNRELATED_TEXT * 9}</p></article></section>',
        f'<div role="navigation">{UNRELATED_TEXT}</div><p hidden>{UNRELATED_TEXT}</p><p style="display: none">{UNRELATED_TEXT}</p>',
        f'<script>var end = "</p>{UNRELATED_TEXT}";</script><style>p {{margin: 0}}</style><!-- <p>{UNRELATED_TEXT}</p> -->',
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(furniture, container):
    page = f"<body>{furniture}<{container}><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></{container}>{furniture}</body>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<form id=page><nav>{LINKS_HTML}</nav><div class=content>{ARTICLE_HTML}</div></form><div>All rights reserved</div>",
        f"<div class=content-sidebar-wrap><div class=entry>{ARTICLE_HTML}</div><div class=sidebar>{UNRELATED_TEXT * 9}</div></div>",
        f"<div class=sidebar-right><article>{ARTICLE_HTML}</article><div id=comments><div class=text>{UNRELATED_TEXT * 9}</div></div>",
        f"<main><div class=sidebar-layout><article>{ARTICLE_HTML}</article></div></main>",
        f"<article class='post comments-open sharing-enabled'>{ARTICLE_HTML}</article>",
        f"<div class=commentary aria-label='How to share cookies'>{ARTICLE_HTML}</div>",
        f"<div><a name=top>{ARTICLE_HTML}</div><div>All rights reserved</div>",
        f"<div>{ARTICLE_HTML}</div><div class=sidebar><div class=text>{UNRELATED_TEXT * 9}</div></div>",
    ],
)
def test_extracts_article_from_boilerplate_like_wrappers(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_ignores_boilerplate_when_article_is_short_or_missing():
    boilerplate = f"<div class=sidebar><p class=widget-text>{UNRELATED_TEXT}</div><div class=ad><p class=text>{UNRELATED_TEXT}</div>"
    assert extract_page_text(f"{boilerplate}<form><p>{UNRELATED_TEXT}</p></form>") == ""
    assert (
        extract_page_text(
            f"<article>Yes</article><div class=sidebar><div class=text>{UNRELATED_TEXT}</div></div>"
        )
        == "Yes"
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<div class=discussion>",
        "<div><h3>12 Comments</h3>",
        "<div><h2>Reader comments (12)</h2>",
    ],
)
def test_removes_long_comment_thread_after_article(opening):
    assert (
        extract_page_text(
            f"<article>{ARTICLE_HTML}</article>{opening}{f'<p>{UNRELATED_TEXT}</p>' * 12}</div>"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_keeps_article_sections_and_table_rows_with_boilerplate_like_names():
    page = f"<article><section id=discussion>{ARTICLE_HTML}</section><table><tr class=header><th>a<tr><td>1</table></article>"
    assert extract_page_text(page).split("\n") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "a",
        "1",
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<main><header><div><h1>Flood</h1></div><p>Share this</p></header>{ARTICLE_HTML}</main>",
        f"<div class=post><div class=entry-header><h1>Flood</h1></div><div class=entry-content>{ARTICLE_HTML}</div></div>",
        f"<article><h1>Flood</h1>{ARTICLE_HTML}<div class=related><h1>More floods</h1>{UNRELATED_TEXT}</div></article>",
    ],
)
def test_keeps_only_article_headline(page):
    assert extract_page_text(f"<header><h1>Site</h1></header>{page}").split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_ranks_unlabeled_elements_by_score_and_link_density():
    page = f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_removes_unlabeled_menu_but_keeps_links_inside_article():
    menu = "<div><a href=/>Home</a> | <a href=/news>All the news</a></div>"
    assert (
        extract_page_text(f"<body>{menu}{ARTICLE_HTML}</body>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}{menu}</article>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nHome | All the news"
    )


@pytest.mark.parametrize("comma", ",،，、")
def test_comma_count_breaks_ties_between_equal_length_texts(comma):
    without_commas = FIRST_PARAGRAPH.replace(",", ";")
    with_commas = FIRST_PARAGRAPH.replace(",", comma)
    page = f"<div>x<div><p>{without_commas}</p></div></div><div>y<div><p>{with_commas}</p></div></div>"
    assert extract_page_text(page) == with_commas


def test_keeps_sibling_elements_that_continue_main_text():
    page = f"<h1>Flood</h1><p>A short lead.</p><div>{ARTICLE_HTML * 4}</div><ul>{LINKS_HTML}</ul><div>{ARTICLE_HTML * 2}</div><p>Print</p>"
    assert extract_page_text(page).split("\n") == [
        "Flood",
        "A short lead.",
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 6,
    ]


def test_keeps_lists_and_code_between_text_sections():
    section = f"<div class=text>{ARTICLE_HTML * 3}</div>"
    page = f"{section}<ul><li>one<li>two</ul><ul>{LINKS_HTML}</ul><pre>x = 1</pre>{section}<pre>after</pre>"
    assert extract_page_text(page).split("\n") == [
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3,
        "one",
        "two",
        "x = 1",
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3,
    ]


def test_unmatched_paragraph_end_tag_splits_blocks():
    assert (
        extract_page_text(f"<article>{FIRST_PARAGRAPH}</p>{SECOND_PARAGRAPH}</article>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_keeps_all_article_blocks_in_order():
    page = (
        "<head><title>Site</title><body class='has-sidebar'><form><div class='page with-sidebar'><article>"
        f"<header><h1>Flood</h1><p>Share this</p></header><section>{ARTICLE_HTML}</section><h2 id='comments-made'>Next</h2>"
        "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table><blockquote>Oh</blockquote></article></div></form>"
    )
    assert extract_page_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Next",
        "one",
        "two",
        "a",
        "b",
        "Oh",
    ]


def test_normalizes_entities_inline_markup_and_whitespace():
    inline_html = "  Fish &amp;amp; <b>ch</b><i>ips</i>\n\t&lt;b&gt; &#233;&#x1F600; <a href=x>here</a> "
    assert (
        extract_page_text(f"<article><p>{inline_html}<p><b>open<br>end")
        == "Fish &amp; chips <b> é😀 here\nopen\nend"
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        block == block.strip()
        for block in extract_page_text("".join(fragments)).split("\n")
    )


def test_handles_edge_cases_large_pages_and_conflicting_columns(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav>": "",
        "no markup": "no markup",
        f"&#{'9' * 5000};": "�",
        "<div>" * 20_000 + FIRST_PARAGRAPH + "</span>" * 20_000: FIRST_PARAGRAPH,
        f"<article>{ARTICLE_HTML * 5000}</article>": "\n".join(
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5000
        ),
    }
    pages_df = make_df(
        spark, "page_id bigint, html string", [(None, html) for html in expected] * 2
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df))
    assert_same_rows(result_df.select("html", "text"), list(expected.items()) * 2)
    assert_conflicting_columns_preserved(result_df)
    assert not extract_main_text(pages_df.limit(0)).collect()
