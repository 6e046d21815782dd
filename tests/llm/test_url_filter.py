"""Test URL rules and aliases against hand-computed results. All URLs and pages are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from haulscope.llm.queries import url_verdicts
from haulscope.llm.queries_sql import LONGEST_URL_RULES_SQL
from haulscope.llm.url_filter import classify_urls, parse_rules
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    assert_tables_equal,
    make_df,
    run_query,
    with_conflicting_columns,
    write_corpus,
)

RULES = ("# a comment", "", "block bad.test", "allow good.test", "block site.test/ads/")


def make_rules(spark, *lines):
    return parse_rules(
        spark.createDataFrame([(line,) for line in lines], "value string")
    )


def canonical_link_html(target):
    return f"<head><LINK href='{target}' rel=canonical></head>"


def meta_refresh_html(target):
    return f'<meta http-equiv="Refresh" content="0; URL={target}">'


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = [
        (
            "HTTP://Example.COM/en/a?b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.net/es/\n?u=http://a.com/", "É.net", "/es/\n", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    data_dir = write_corpus(tmp_path, pages=[(None, url, None) for url, *_ in cases])
    verdicts = url_verdicts(spark, data_dir).select("host", "path", "rule", "verdict")
    assert_rows_equal(verdicts, [case[1:] for case in cases])


@pytest.mark.parametrize("broadcast_bytes", [10**8, 0])
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, broadcast_bytes):
    cases = [
        (
            "http://mirror.test/1",
            canonical_link_html("https://BAD.test/x#top"),
            "block",
            "bad.test/x",
        ),
        (
            "http://short.test/2",
            "x" * 10**6 + meta_refresh_html("//mirror.test/1"),
            "block",
            "bad.test/x",
        ),
        (
            "http://good.test/3",
            meta_refresh_html("http://short.test/2"),
            "allow",
            "bad.test/x",
        ),
        ("http://hop.test/0", None, "block", "bad.test/x"),
        (
            "http://site.test/a/b",
            canonical_link_html("../ads/?a&amp;b"),
            "block",
            "site.test/ads/?a&b",
        ),
        (
            "http://bad.test/moved",
            meta_refresh_html("http://new.test/"),
            "block",
            "bad.test/moved",
        ),
        ("https://new.test/", "", "block", "bad.test/moved"),
        ("https://new.test/?other", "", "allow", None),
        ("http://self.test/", canonical_link_html("/"), "allow", None),
        ("http://fine.test/", canonical_link_html("http://self.test/"), "allow", None),
        (
            "http://quiet.test/",
            f"<!-- {canonical_link_html('http://bad.test/')} -->",
            "allow",
            None,
        ),
        (
            "http://linking.test/",
            '<link rel="icon" href="http://bad.test/">',
            "allow",
            None,
        ),
        (
            "http://broken.test/",
            canonical_link_html("http://[bad.test/"),
            "allow",
            None,
        ),
        (None, canonical_link_html("http://bad.test/"), "allow", None),
    ]
    pages = make_df(
        spark, "pages", [(n, url, html) for n, (url, html, *_) in enumerate(cases)]
    )
    redirect_rows = [(f"http://hop.test/{n}", f"/{n + 1}") for n in range(9)]
    redirect_rows += [
        ("http://hop.test/9", "http://bad.test/x"),
        ("http://fine.test/", None),
    ]
    redirects = spark.createDataFrame(redirect_rows, "url string, location string")
    with overridden(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
        classified_df = classify_urls(
            with_conflicting_columns(pages), make_rules(spark, *RULES), redirects
        )
    assert_rows_equal(
        classified_df.select("url", "verdict", "blocked_alias"),
        [(url, *rest) for url, _, *rest in cases],
    )


def test_every_canonical_link_and_meta_refresh_creates_alias_edge(spark):
    rows = [
        (
            1,
            "http://a.test/",
            canonical_link_html("/") + canonical_link_html("http://bad.test/1"),
        ),
        (
            2,
            "http://b.test/",
            meta_refresh_html("/") + meta_refresh_html("http://bad.test/2"),
        ),
        (
            3,
            "http://c.test/",
            canonical_link_html("/")
            + f"<!-- {canonical_link_html('http://bad.test/3')} -->",
        ),
        (4, "http://d.test/", None),
    ]
    classified_df = classify_urls(
        make_df(spark, "pages", rows), make_rules(spark, *RULES)
    )
    expected = [(1, "block"), (2, "block"), (3, "allow"), (4, "allow")]
    assert_rows_equal(classified_df.select("page_id", "verdict"), expected)


def test_blocks_all_aliases_of_high_degree_url(spark):
    rows = [
        (n, f"http://a.test/{n}", meta_refresh_html("http://bad.test/") * (n % 2))
        for n in range(600)
    ]
    classified_df = classify_urls(
        make_df(spark, "pages", rows), make_rules(spark, *RULES)
    )
    expected = [(n, "block" if n % 2 else "allow") for n in range(600)]
    assert_rows_equal(classified_df.select("page_id", "verdict"), expected)


@pytest.mark.parametrize("lines", [("block a.test/", "allow A.test/"), ()])
def test_allows_url_on_rule_tie_or_no_match(spark, lines):
    classified_df = classify_urls(
        make_df(spark, "pages", [(1, "http://a.test/")]), make_rules(spark, *lines)
    )
    assert classified_df.first().verdict == "allow"


def test_rejects_malformed_rule(spark):
    with pytest.raises(SparkRuntimeException, match="Not a URL rule: deny a.test"):
        make_rules(spark, "deny a.test").collect()


def test_sample_without_aliases_matches_sql(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir).drop("blocked_alias")
    assert_tables_equal(verdicts, run_query(LONGEST_URL_RULES_SQL, sample_dir))
