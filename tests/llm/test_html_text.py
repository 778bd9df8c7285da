"""Tests for main-text extraction on synthetic pages, including malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import make_df, plan_of, collect_sorted_rows
from tillstar.llm.html_text import extract_main_text, main_text

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
BODY_HTML = f"<p>{FIRST}</p><h2>Part two</h2><ul><li>One<li>Two</ul><p>{SECOND}<p>End"
EXPECTED_ARTICLE = "\n\n".join(
    ["Headline", FIRST, "Part two", "One", "Two", SECOND, "End"]
)
MENU_HTML = "<ul>" + '<li><a href="/">Home and garden</a></li>' * 40 + "</ul>"


def test_density_ratios_find_article_without_semantic_markup():
    comments_html = "".join(
        f"<div class='z'><p>{generate_text(n, 12)}</p></div>" for n in range(3)
    )
    page = (
        f"<body><div class='t'>{MENU_HTML}</div><div class='u'>We use biscuits. Accept?</div>"
        f"<div class='v'><h1>Headline</h1><div class='w'>{BODY_HTML}</div></div>"
        f"<div class='x'>{comments_html}</div><div class='y'>Copyright, all rights kept.</div></body>"
    )
    assert main_text(page) == EXPECTED_ARTICLE


def test_removes_tagged_boilerplate_regardless_of_length():
    boilerplate = f"<p>{generate_text(3, 400)}</p>"
    page = (
        f"<title>Title</title><style>p {{}}</style><script>a = '</p>' < 1</script><!-- note -->"
        f"<body class='sidebar-left'><header>{boilerplate}</header><nav>{MENU_HTML}</nav>"
        f"<div id='cookie_notice'>{boilerplate}</div><div class='with-sidebar'>"
        f"<article><header><h1>Headline</h1></header><div class='ad'>{boilerplate}</div>"
        f"<div class='lead'>{BODY_HTML}</div><p hidden>Hidden</p><form>{boilerplate}</form>"
        f"<section><article>{boilerplate}</article></section><footer>{boilerplate}</footer></article>"
        f"<aside>{boilerplate}</aside></div><section class='comments'>{boilerplate}</section>"
    )
    assert main_text(page) == EXPECTED_ARTICLE


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form>",
        "<div class='page sidebar-right'>",
        "<article class='category-social tag-menu'>",
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(wrapper):
    page = (
        f"<header><h1>Site</h1></header>{wrapper}<nav>{MENU_HTML}</nav><h1>Headline</h1>{BODY_HTML}"
        f"<div class='sidebar'><p>{generate_text(3, 60)}</div><form><p>{generate_text(4, 60)}</form>"
    )
    assert main_text(page) == EXPECTED_ARTICLE


@pytest.mark.parametrize(
    "opening", ["<form>", "<div class='comments'>", "<div id='commentList'>"]
)
def test_boilerplate_with_own_headline_is_not_treated_as_wrapper(opening):
    boilerplate = f"<p>{generate_text(3, 400)}"
    assert (
        main_text(
            f"<div><h1>Headline</h1>{BODY_HTML}</div>{opening}<h1>Yours</h1>{boilerplate}"
        )
        == EXPECTED_ARTICLE
    )
    assert main_text(opening + boilerplate) == ""


def test_inline_ad_removal_stops_at_block_boundary():
    page = "<article>One <span class='ad'><b>Buy</b></span> two. <i class=promo>Buy<p>Three."
    assert main_text(page) == "One two.\n\nThree."


def test_keeps_headings_regardless_of_anchors():
    page = f"<article><h2 id='related-work'>A</h2><p>{FIRST}<h4><a href='#b'>B</a></h4></article>"
    assert main_text(page) == f"A\n\n{FIRST}\n\nB"


@pytest.mark.parametrize(
    "rest", ["", "<a href='/next", "</", "<!-- note", "<script>track("]
)
def test_truncated_page_does_not_leak_markup(rest):
    assert main_text(f"<article>One</p>1 < 2 &amp{rest}") == "One\n\n1 < 2 &"


def test_prefers_short_article_over_long_generic_div():
    page = f"<div>{FIRST}</div><article><h1>No</h1><p>Yes.</p></article>"
    assert main_text(page) == "No\n\nYes."


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<article><p> a&amp;lt;\n\t<b>b</b>old<br>&#233;&nbsp;&lt;i&gt; <p><a href=x>Link</a>"
    assert main_text(page) == "a&lt; bold é <i>\n\nLink"


@pytest.mark.parametrize("opening", ["<p>", "<div>", "<p><b><font>", "<li>"])
def test_long_page_with_unclosed_tags_is_fully_extracted(opening):
    lines = [f"Line {n:05}." for n in range(20_000)]
    assert main_text(opening + opening.join(lines)) == "\n\n".join(lines)


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ <![ <!-- &# p li td script <p> </p> <td> a \0".split())
    )
)
def test_handles_arbitrary_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_extraction_preserves_rows_and_columns(spark):
    html_values = [None, "", "<nav>Menu</nav>", "plain", "plain"]
    pages_df = add_conflicting_columns(
        make_df(spark, "html string, text int", [(html, 1) for html in html_values])
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns and "Exchange" not in plan_of(
        extracted_df
    )
    assert collect_sorted_rows(extracted_df, "text") == [("",)] * 3 + [("plain",)] * 2
    assert extract_main_text(pages_df.limit(0)).isEmpty()
