"""Test URL rules and learned path templates. All hosts are made up."""

import pytest
from pyspark.sql import functions as F

from rosterlake.llm import queries
from rosterlake.llm.url_filter import classify_urls
from rosterlake.session import create_local_dataframe
from tests.llm.corpus import is_native, read_sample_rows, with_clashing_columns
from tests.support import assert_rows_equal


def apply_url_rules(spark, rows, rules=()):
    pages = with_clashing_columns(
        create_local_dataframe(spark, rows, "url string, bad boolean")
    )
    return classify_urls(pages, F.col("bad"), rules)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "https://A.Example.ORG/es/Ñ?x=/#y",
            "a.example.org",
            "/es/Ñ",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15#top",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
        ("http://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://com/de/", "example.org", "", None, "allow"),
        ("://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
        ("http://É.telecom/de/", "É.telecom", "/de/", None, "allow"),
        ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
        (
            f"http://example.com/de{deep_path}",
            "example.com",
            f"/de{deep_path}",
            "com/de/",
            "block",
        ),
    ]
    verdicts = apply_url_rules(
        spark, [(case[0], None) for case in cases], queries.URL_RULES
    )
    assert is_native(verdicts)
    actual = verdicts.select("url", "host", "path", "rule", "verdict", "shape")
    assert_rows_equal(actual, [(*case, "theirs") for case in cases])


@pytest.fixture(scope="module")
def learned(spark):
    """Classify labelled and unlabelled URLs together and return (template, verdict) for each unlabelled URL."""
    labelled = []
    for n in range(100):
        name = "".join(chr(ord("g") + int(digit)) for digit in str(n))
        labelled += [
            (f"forum.example/user/{name}/ads", n > 3),
            (f"forum.example/user/{name}/posts", n < 3),
        ]
        labelled += [
            (f"forum.example/{language}/offer-{n}.html", n > 5)
            for language in ("en", "fr")
        ]
        labelled += [(f"shop.example/{a}/{b}", a == b) for a in "xy" for b in "xy"]
        labelled += [(f"other.example/user/{name}/ads", False)]
    labelled += [(f"tiny.example/{n}", True) for n in range(2)] + [
        ("forum.example/it/offer-1.html", None)
    ] * 5
    unlabelled = """forum.example/user/newcomer/ads forum.example/user/newcomer/posts other.example/user/newcomer/ads
        forum.example/fr/offer-777.html shop.example/x/x shop.example/x/y tiny.example/9""".split()
    rows = [
        (f"https://{url}", is_bad)
        for url, is_bad in [*labelled, *((url, None) for url in unlabelled)]
    ]
    return {
        row.url[8:]: (row.template, row.verdict)
        for row in apply_url_rules(spark, rows).where("bad IS NULL").collect()
    }


def test_variable_segments_become_wildcards_per_host(learned):
    assert learned["forum.example/user/newcomer/ads"] == ("/user/*/ads", "block")
    assert learned["forum.example/user/newcomer/posts"] == ("/user/*/posts", "allow")
    assert learned["other.example/user/newcomer/ads"] == ("/user/*/ads", "allow")


def test_merges_only_branches_with_similar_labels(learned):
    assert learned["forum.example/fr/offer-777.html"] == ("/+/offer-*.html", "block")
    assert learned["forum.example/it/offer-1.html"] == ("/it/offer-*.html", "allow")
    # Both branches have 50% bad labels, but on different subpaths, so they must not merge.
    assert (learned["shop.example/x/x"], learned["shop.example/x/y"]) == (
        ("/x/x", "block"),
        ("/x/y", "allow"),
    )


def test_template_with_too_few_labels_is_not_blocked(learned):
    assert learned["tiny.example/9"] == ("/*", "allow")


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(spark, []).isEmpty()


def test_classifies_every_sample_page(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:1] for row in verdicts],
        [(row["page_id"],) for row in read_sample_rows(sample_dir, "pages")],
    )
    for row in verdicts:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        fallback = (0, None, "block" if row.purity >= 0.8 else "allow")
        assert (row.rule, row.verdict) == max(matching_rules, default=fallback)[1:]
