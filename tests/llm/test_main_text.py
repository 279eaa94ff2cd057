"""Tests for main-text extraction on synthetic HTML pages."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import sorted_rows
from tickloom.llm.html_blocks import extract_blocks
from tickloom.llm.main_text import extract_main_text, select_main_blocks
from tickloom.session import create_small_dataframe

FIRST_PARAGRAPH = " ".join(
    [
        "The river rose in the night, and by morning it had reached the steps of the mill."
    ]
    * 3
)
SECOND_PARAGRAPH = " ".join(
    ["Nobody in the village could say when the water would fall back to its old bed."]
    * 3
)
PROMO_PARAGRAPH = " ".join(
    ["We would like to tell you about all of the things that we have on offer."] * 4
)
KEYWORDS = " ".join(["cheap watches bags shoes outlet discount"] * 6)
LINKS = "<ul>" + "<li><a href='/x'>Another page</a>" * 4 + "</ul>"


def kept(html: str) -> list[str]:
    return [block.text for block in select_main_blocks(extract_blocks(html))]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a &amp; b&nbsp;&#233;&#x41; &lt;p&gt; &amp;amp; &nosuch;",
            ["a & b éA <p> &amp; &nosuch;"],
        ),
        ("<p> in<b>line</b>\n\t<i>text</i> </p><p> </p>", ["inline text"]),
        ("<p><b>one<br>two<br> <br>three<p>four", ["one two", "three", "four"]),
        (
            "a<script>if (x < 1) write('</p><p>')</SCRIPT >b<style>p{}</style><!-- <p>c</p> -->",
            ["ab"],
        ),
        ("<p title='a > b' data-x=\"<p>\">1 < 2 and 3 > 2</p>", ["1 < 2 and 3 > 2"]),
        (
            "<p>a<span hidden>x</span><span style='display: none'><i>y</span>b<button>z</button>",
            ["ab"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></p>d", ["a", "b", "c", "d"]),
        ("<svg><path/><text>icon</text></svg>cut <a href='never closed", ["cut"]),
        ("text<!-- never closed <p>more", ["text"]),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A�"]),
    ],
    ids=range(10),
)
def test_extracted_blocks_match_browser_rendering(html, blocks):
    assert [block.text for block in extract_blocks(html)] == blocks


def test_classifies_blocks_by_density_without_markup_hints():
    html = f"""<div>Site name</div><div>{LINKS}</div>
        <div><h2>The flood</h2><p>{FIRST_PARAGRAPH}</p><p>So it was.</p><p>{SECOND_PARAGRAPH}</p><p>The end.</p></div>
        <div><p>{KEYWORDS}</p></div><div>More</div>{LINKS}<div>Made in 2024</div>"""
    assert kept(html) == [
        "The flood",
        FIRST_PARAGRAPH,
        "So it was.",
        SECOND_PARAGRAPH,
        "The end.",
    ]


def test_short_block_inherits_classification_from_neighbours():
    short_block = "<div>So it was.</div>"
    assert kept(
        f"<div>{FIRST_PARAGRAPH}</div>{short_block}<div>{SECOND_PARAGRAPH}</div>"
    ) == [FIRST_PARAGRAPH, "So it was.", SECOND_PARAGRAPH]
    assert kept(
        f"<div>{FIRST_PARAGRAPH}</div>{LINKS}{short_block}{LINKS}<div>{SECOND_PARAGRAPH}</div>"
    ) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_drops_tagged_boilerplate_even_if_it_resembles_prose(wrapper):
    html = f"""<body class="has-sidebar"><header><h1>Site</h1><p>{PROMO_PARAGRAPH}</p></header>
        <div id="cookieNotice">{PROMO_PARAGRAPH}</div><div class="page with-sidebar"><{wrapper}><h1>The flood</h1><p>{FIRST_PARAGRAPH}
        <div class="ad-slot">{PROMO_PARAGRAPH}</div><p>See <a href="/map">the map</a> for the road.<form>{PROMO_PARAGRAPH}</form>
        <p>{SECOND_PARAGRAPH}</p><section id="comments"><article><p>{PROMO_PARAGRAPH}</p></article></section></{wrapper}>
        <aside>{PROMO_PARAGRAPH}</aside></div><footer>{PROMO_PARAGRAPH}"""
    assert kept(html) == [
        "The flood",
        FIRST_PARAGRAPH,
        "See the map for the road.",
        SECOND_PARAGRAPH,
    ]


def test_article_element_keeps_short_and_non_english_blocks_but_drops_link_lists():
    non_english_text = "река поднялась ночью " * 20
    html = f"<p>{PROMO_PARAGRAPH}</p><article><header><h1>T</h1>By A</header><p>{non_english_text}{LINKS}<p>x{LINKS}<p>End</article>"
    assert kept(html) == ["T", non_english_text.strip(), "End"]


def test_form_wrapping_whole_page_is_not_boilerplate():
    assert kept(
        f"<form>{LINKS}<div><h1>The flood</h1><p>{FIRST_PARAGRAPH}</p></div></form>"
    ) == ["The flood", FIRST_PARAGRAPH]


def test_drops_untagged_notice_above_headline_and_trailing_comments():
    html = f"""<div>{PROMO_PARAGRAPH}</div><div><h1>T</h1><p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}</div>
        <div><h3>12 Comments</h3><div><p>{PROMO_PARAGRAPH}</p></div></div><div>© 2024. {PROMO_PARAGRAPH}</div>"""
    assert kept(html) == ["T", FIRST_PARAGRAPH, "Comments", SECOND_PARAGRAPH]


def test_headline_distinguishes_article_from_teaser_and_wrapper():
    teaser = "<article><p>Read next: the drought.</p></article>"
    assert kept(f"<div><h1>T</h1><p>{FIRST_PARAGRAPH}</p></div>{teaser}") == [
        "T",
        FIRST_PARAGRAPH,
    ]
    assert kept(
        f"<div class='content-sidebar'><article><h1>T</h1><p>{FIRST_PARAGRAPH}</article>{teaser}</div>"
    ) == ["T", FIRST_PARAGRAPH]


def test_extracts_short_article_without_markup_hints():
    assert kept(
        f"{LINKS}<div><h1>T</h1><p>{FIRST_PARAGRAPH[:81]}</p><p>End</p></div>{LINKS}"
    ) == ["T", FIRST_PARAGRAPH[:81], "End"]


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>x",
        "<a ",
        "<a x='",
        "<!--",
        "</p>",
        "<form><h1>",
        "<script>",
        "<",
        "&",
    ],
)
def test_pathological_pages_are_processed_in_linear_time(unit):
    start_time = time.process_time()
    kept(unit * 100_000)
    assert time.process_time() - start_time < 20


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/ ='\"&x",
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "<h1>",
                "</div>",
                "<div",
                "<article>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(parts):
    assert all(text and text == text.strip() for text in kept("".join(parts)))


def test_handles_nulls_long_pages_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, LINKS),
        (3, f"<p>{FIRST_PARAGRAPH}" * 10_000),
    ]
    pages = create_small_dataframe(spark, rows, "page_id long, html string").withColumn(
        "text", lit(1)
    )
    expected = [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, "\n\n".join([FIRST_PARAGRAPH] * 10_000)),
    ]
    assert sorted_rows(extract_main_text(pages), "page_id", "text") == expected
    assert extract_main_text(pages.limit(0)).count() == 0
