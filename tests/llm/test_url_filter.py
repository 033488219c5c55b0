"""Tests for URL filtering rules and the exactness of the Bloom filter cascade."""

import pyarrow as pa
import pytest

from ebbwatch.llm.bloom import build_cascade, cascade_contains
from ebbwatch.llm.queries import URL_RULES
from ebbwatch.llm.url_filter import build_keyword_blocklist, filter_urls
from ebbwatch.sources.scratch import literal_frame
from tests.llm.corpora import collect_sorted_by_id, with_conflicting_columns

# Synthetic URLs, each with its expected host, path, rule, matched blocklist key and verdict.
CASES = [
    (
        "HTTP://WWW.Example.com/en/A?x=/y#z",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        None,
        "allow",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        None,
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", None, "allow"),
    ("http://bad.com/x", "bad.com", "/x", "com/", "bad.com", "allow"),
    ("http://bad.com?x", "bad.com", "", None, "bad.com", "block"),
    ("x://net/es/1#://y", "net", "/es/1", "net/es/", None, "block"),
    ("http://É.net/ES/", "É.net", "/ES/", None, None, "allow"),
    ("http://me@x.Bad.org.:80/a", "me@x.bad.org.:80", "/a", None, "bad.org", "block"),
    ("http://bad.org/Page", "bad.org", "/Page", None, "bad.org/Page", "block"),
    ("http://notbad.org/Page\n", "notbad.org", "/Page\n", None, None, "allow"),
    (
        f"http://{'a.' * 50_000}bad.org",
        f"{'a.' * 50_000}bad.org",
        "",
        None,
        "bad.org",
        "block",
    ),
    ("bad.org/en/", "", "", None, None, "allow"),
    ("://", "", "", None, None, "allow"),
    (None, "", "", None, None, "allow"),
    (None, "", "", None, None, "allow"),
]


def make_pages(spark, urls):
    return literal_frame(spark, enumerate(urls), "page_id bigint, url string")


def keys(spark, values):
    return literal_frame(spark, [(value,) for value in values], "key string")


@pytest.mark.parametrize("keys_at_once", [100, 2])
def test_rules_take_precedence_over_blocklist(spark, keys_at_once):
    pages_df = with_conflicting_columns(
        make_pages(spark, [case[0] for case in CASES]), "key", "host", "verdict"
    )
    blocklist_df = keys(
        spark, ["bad.com", "BAD.org", "bad.org", "Bad.org/Page", None, ""]
    )
    rows = collect_sorted_by_id(
        filter_urls(pages_df, blocklist_df, URL_RULES, keys_at_once), "page_id"
    )
    assert [
        tuple(
            row[name]
            for name in ("url", "host", "path", "rule", "listed_key", "verdict")
        )
        for row in rows
    ] == CASES


def test_blocklist_matches_long_host_and_its_subdomains(spark):
    host = "label." * 60 + "org"
    urls = [
        f"http://{name}/x"
        for name in (host, "a." * 20_000 + host, f"x{host}", host[6:])
    ]
    rows = collect_sorted_by_id(
        filter_urls(make_pages(spark, urls), keys(spark, [host])), "page_id"
    )
    assert [row["listed_key"] for row in rows] == [host, host, None, None]


def test_cascade_eliminates_false_positives_of_first_filter(spark):
    universe = [f"site{i}.org" for i in range(30_000)]
    cascade = build_cascade(
        keys(spark, [*universe[::7], "elsewhere"]),
        keys(spark, universe * 2).repartition(4),
    )
    expected = [i % 7 == 0 for i in range(len(universe))]
    assert len(cascade) > 2
    assert cascade_contains(cascade[:1], pa.array(universe)).tolist() != expected
    assert cascade_contains(cascade, pa.array(universe)).tolist() == expected


def test_pages_are_neither_joined_nor_shuffled(spark):
    result_df = filter_urls(
        make_pages(spark, ["http://a.org/"]), keys(spark, ["a.org"])
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_keyword_blocklist_matches_whole_words_in_domain(spark):
    urls = [
        "http://m.Casino-win.org/",
        "http://roads.org/ads",
        "http://m.casino-win.org:80/x",
        None,
    ]
    assert build_keyword_blocklist(
        make_pages(spark, urls), ["casino", "ads"]
    ).collect() == [("m.casino-win.org",)]


def test_empty_tables(spark):
    assert (
        filter_urls(make_pages(spark, []), keys(spark, ["a.org"]), URL_RULES).collect()
        == []
    )
    assert (
        filter_urls(make_pages(spark, ["http://a.org/"]), keys(spark, []))
        .first()
        .verdict
        == "allow"
    )
