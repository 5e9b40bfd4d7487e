"""Test column functions on synthetic edge-case inputs."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rosterlake.functions import csv_text, dates, text, web
from rosterlake.session import create_local_dataframe

WIKI_BASE_URL = "https://wiki.example/wiki/"

CASES = {
    "trim": (
        text.trim,
        {"\xa0x \n": "x", "　": "", "a b": "a b", "​x": "​x", "\x1fx": "\x1fx"},
    ),
    "has_content": (text.has_content, {"": False, " \xa0\n": False, " x": True}),
    "single_line": (text.single_line, {" a\nb\n": "ab", "a\r\nb": "a\rb"}),
    "default_if_empty": (
        lambda value: text.default_if_empty(value, "Any"),
        {"": "Any", "  ": "  ", "x": "x"},
    ),
    "drop_remark": (
        text.drop_remark,
        {"Guild (a) (b)": "Guild", "Guild": "Guild", "(x)": ""},
    ),
    "cut_after_year": (
        text.cut_after_year,
        {"April 26, 2023 (1.0)": "April 26, 2023", "A,B": "A,B", "No comma": None},
    ),
    "second_word": (
        text.second_word,
        {"Tall Female": "Female", "Female": None, "  a  b": "", "a\xa0b": None},
    ),
    "first_half": (
        text.first_half,
        {"Red Hares Red Hares": "Red Hares", "HaresHares": "HaresH", "🜁": "🜁", "": ""},
    ),
    "text_shape": (
        text.text_shape,
        {"Sept  5, 2023": "a 9, 9", "2021-05-02": "9-9-9", "": ""},
    ),
    "fold_name": (text.fold_name, {" ÄDA\xa0\tLee\n": "äda lee", "\xa0": ""}),
    "parse_date": (
        dates.parse_date,
        {
            "may  02,\xa02024": date(2024, 5, 2),
            "24-May-68": date(2068, 5, 24),
            "24-MAY-69": date(1969, 5, 24),
            "29-Feb-00": date(2000, 2, 29),
            "10 October 1582": date(1582, 10, 10),
            "January 1, 0001": date(1, 1, 1),
            **dict.fromkeys(
                [
                    "Sept 5, 2023",
                    "Sep 5, 2023",
                    "February 29, 1900",
                    "May 22,2024",
                    "May 2, 2024\n",
                ]
            ),
            **dict.fromkeys(
                [
                    " 2 May 2021",
                    "2-June-21",
                    "May 0, 2021",
                    "May 2, 0000",
                    "May ２, 2021",
                    "TBA",
                    "",
                ]
            ),
        },
    ),
    "parse_iso_date": (
        dates.parse_iso_date,
        {
            "2020-02-29": date(2020, 2, 29),
            **dict.fromkeys(["2021-02-29", "2021-5-2", "2021-05", "2021-05-02T00"]),
        },
    ),
    "roster_page_url": (
        lambda name: web.roster_page_url(F.lit(WIKI_BASE_URL), name),
        {
            "Bo and Cy": WIKI_BASE_URL + "Bo_%26_Cy",
            "Sandy": WIKI_BASE_URL + "Sandy",
            "and and ": WIKI_BASE_URL + "%26_%26_",
        },
    ),
    "link_target": (
        lambda href: web.link_target(F.lit(WIKI_BASE_URL), href),
        {
            "/wiki/A%26B#Story": WIKI_BASE_URL + "A%26B",
            "/w/index.php": None,
            "https://other.example/wiki/A": None,
        },
    ),
    "split_records": (
        csv_text.split_records,
        {'a,"b\nc"\r\n\r\n,\nx"y': ['a,"b\nc"', ",", 'x"y'], "": []},
    ),
    "split_fields": (
        csv_text.split_fields,
        {',"a,""b",': ["", '"a,""b"', ""], '"open,end': ['"open', "end"]},
    ),
}


def apply(spark, column_fn, values):
    df = create_local_dataframe(spark, zip(values), "value string")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_cases_and_null(spark, name):
    column_fn, expected = CASES[name]
    assert apply(spark, column_fn, [*expected, None]) == {**expected, None: None}


@pytest.mark.parametrize(
    ("form", "pattern"),
    [("long", "%B %d, %Y"), ("day_first", "%d %B %Y"), ("short", "%d-%b-%y")],
)
def test_parse_date_matches_strptime_over_full_century(spark, form, pattern):
    date_strings = [
        (date(1969, 1, 1) + timedelta(days)).strftime(pattern) for days in range(36_525)
    ]
    expected = {
        date_string: datetime.strptime(date_string, pattern).date()
        for date_string in date_strings
    }
    assert (
        apply(spark, lambda value: dates.parse_date(value, form), date_strings)
        == expected
    )


def test_split_records_keeps_long_quoted_field_in_one_record(spark):
    content = '"' + 'say ""hi"",\n' * 100_000 + '",last'
    assert apply(
        spark, lambda value: F.size(csv_text.split_records(value)), [content]
    ) == {content: 1}
