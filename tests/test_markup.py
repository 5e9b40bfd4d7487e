"""Compare the markup helpers with the standard library's HTML parser. All malformed markup here is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.functions import markup
from rosterlake.model import RAGGED_LISTING
from rosterlake.plans.pages import listing_grid
from tests.brute_force import Document
from tests.support import make_fetch, game

HTML_FRAGMENTS = [
    *[
        '<div data-source="a">',
        "<DIV title='>' DATA-SOURCE='b'>",
        "<div data-source=a&amp;b>",
        "<div data-sources=c>",
    ],
    *[
        "<div>",
        "<div>",
        "</div>",
        "</div>",
        "</DIV >",
        "<div/>",
        "<div>value</div>",
        "<br>",
        "<br/>",
        "<img src=x>",
    ],
    *[
        "<h1>",
        "</h1>",
        "<b>",
        "</b>",
        "<span class='big mw-page-title-main'>",
        "<span class=mw-page-title>",
        "</span>",
    ],
    *[
        "<tbody>",
        "</tbody>",
        "<tr>",
        "</tr>",
        "<td>",
        "</td>",
        "<th>",
        "<tr><td>cell</td></tr>",
    ],
    *[
        "<!-- <div> -->",
        "<script>'</div>'</script>",
        "<style>h1 {}</style>",
        "text",
        " two\nlines ",
        "&nbsp;",
        "1 < 2",
    ],
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_malformed_html_extraction_matches_reference_parser(html):
    document = Document(html)
    assert markup.heading(html) == document.heading()
    assert markup.main_title(html) == document.main_title()
    assert dict(markup.fields(html)) == document.fields()
    assert markup.table_rows(html) == document.table_rows()


SIMPLE_INFOBOXES = [
    '<div class="item" data-source="a"><h3>A</h3>\n<div class="value"><b>x &amp; y</b><br/><small>z</small></div>',
    *[
        '<div data-source="c"><div></div></div>',
        '<div data-source="d" data-source="e"><div>twice</div></div>',
    ],
    *['<a title="<div data-source=f>">', "</a>", "İİİİİİİİİİİİ"],
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(SIMPLE_INFOBOXES) | st.sampled_from(HTML_FRAGMENTS), max_size=20
    ).map("".join)
)
def test_simple_infoboxes_in_malformed_html_match_reference_parser(html):
    assert dict(markup.fields(html)) == Document(html).fields()


def test_simple_infoboxes_skip_element_traversal(monkeypatch):
    monkeypatch.setattr(markup, "elements", None)
    html = f"<h1>Ada</h1>{SIMPLE_INFOBOXES[0]}</div>{SIMPLE_INFOBOXES[1]}<div><p>The rest of the article</p></div>"
    assert markup.fields(html) == [("a", ("x & yz", "x & y")), ("c", ("", ""))]


def test_distinguishes_missing_and_empty_fields():
    html = '<div data-source="empty"><div></div></div><div data-source="bare">no inner div</div>'
    assert markup.fields(html) == [("empty", ("", ""))]


def test_field_value_includes_deeply_nested_elements():
    value = "<b>" * 30 + "Ma</b>le" + "</b>" * 29 + "<div>in</div>z"
    assert markup.fields(
        f"<div data-source=g><h3>G</h3><div>{value}</div>out</div>"
    ) == [("g", ("Maleinz", "Ma"))]


def build_listing_grid(spark, tables, rows_html):
    html = f"<tbody></tbody><tbody><tr><th>One</th><th>Two</th></tr>{rows_html}</tbody>"
    data_dir = tables(
        games=[game(1, RAGGED_LISTING)],
        page_fetches=[make_fetch(1, 1, "All", listing_no=1, html=html)],
    )
    return listing_grid(spark, data_dir).drop("fetch_id")


@pytest.mark.parametrize("digits", [11, 19, 5000])
def test_merged_cells_expand_with_earlier_cell_taking_precedence(spark, tables, digits):
    rows_html = f"<tr><td>a</td><td rowspan={'9' * digits}>b</td></tr><tr><td colspan=3>c</td></tr>"
    assert sorted(build_listing_grid(spark, tables, rows_html).collect()) == [
        (1, 1, "One", "a", False),
        (1, 2, "Two", "b", False),
        (2, 1, "One", "c", False),
        (2, 2, "Two", "b", True),
        (2, 3, None, "c", True),
    ]


def test_large_colspan_is_expanded_in_spark(spark, tables):
    rows_html = "<tr><td colspan=300000>wide</td><td>after</td></tr>"
    assert len(markup.roster_cells(f"<tbody></tbody><tbody><tr></tr>{rows_html}")) == 2
    summary_df = build_listing_grid(spark, tables, rows_html).selectExpr(
        "count(DISTINCT column_no)", "max_by(cell_text, column_no)"
    )
    assert summary_df.first() == (300_001, "after")


def test_prose_extracts_unclosed_paragraphs_once():
    assert markup.prose(
        "<div>" + "<p>word" * 4000 + "</div>no<P>last</P><p></p>"
    ).split() == ["word"] * 4000 + ["last"]


@pytest.mark.parametrize(
    "filler", ["<div>", "</b>", "< ", "<p>word</p>", "<div><b>", "<!-- -->"]
)
def test_large_page_is_parsed_within_time_limit(filler):
    html = filler * 100_000 + "<h1>End</h1><div data-source=last><div>value"
    start_time = time.monotonic()
    assert (markup.heading(html), markup.fields(html)) == (
        "End",
        [("last", ("value", "value"))],
    )
    assert time.monotonic() - start_time < 20
