"""Tests comparing URL verdicts with a brute-force rule scan. All sites are fictional."""

import re
from itertools import product

import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, plan_of, collect_sorted_rows, settings
from tillstar.llm import url_filter
from tillstar.llm.url_filter import (
    build_bloom_filter,
    apply_bloom_filter,
    drop_blocked,
    classify_urls,
)

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
FILTER_RULES = [
    ("test", "/", "block"),
    ("a.test", "/en/", "allow"),
    ("b.a.test", "/e", "block"),
    ("a.test", "/en/x", "block"),
    ("é.example", "", "block"),
    *((f"site{n}.example", "/", "block") for n in range(900)),
]


def brute_force_url_verdict(url):
    after_scheme = url.partition("://")[2] if url else ""
    host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in FILTER_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("overloaded", [False, True])
def test_verdicts_are_exact_with_saturated_bloom_filter_and_no_broadcast(
    spark, monkeypatch, overloaded
):
    hosts = [
        "test",
        "A.Test",
        "b.a.test",
        "ba.test",
        "a.test:80",
        "a.testing",
        "É.example",
        "",
    ]
    hosts += ["é.example", "www.site7.example", "site7000.example", "test.", ".test"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/x?y#z",
        "?q=/en/",
        "#/en/",
        "/a\nb://a.test/en/",
    ]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, "", "a.test/en/", "x://" + "a." * 20_000 + "test/" + "p" * 50_000]
    pages_df = add_conflicting_columns(make_df(spark, PAGES, enumerate(urls)))
    rules_df = make_df(spark, RULES, FILTER_RULES)
    if overloaded:
        monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified_df = classify_urls(
            pages_df, rules_df, max_blocks=1 if overloaded else 1000
        )
    assert collect_sorted_rows(classified_df) == [
        (n, *brute_force_url_verdict(url)) for n, url in enumerate(urls)
    ]
    assert "Python" not in plan_of(classified_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    bloom = build_bloom_filter(keys_df.where("id < 3200"), "key", 100)
    candidates_df = apply_bloom_filter(keys_df, "key", bloom, 100)
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 3200)", "count_if(id >= 3200)"
    ).first()
    assert true_positives == 3200 and 0 < false_positives < 200


def test_drop_blocked_handles_edge_case_rules_and_duplicate_pages(spark):
    rules = [("BAD.test", None, "block"), (None, "/", "block"), ("ok.test", "/", None)]
    rules += [("tie.test", "a", "allow"), ("tie.test", "/a", "block")]
    urls = ["x://bad.test", "x://ok.test/", "x://ok.test/", "x://tie.test/ab", None]
    pages_df = add_conflicting_columns(
        make_df(spark, PAGES, zip([None, 2, 2, 3, 4], urls))
    )
    allowed_df = drop_blocked(pages_df, make_df(spark, RULES, rules))
    assert allowed_df.columns == pages_df.columns and collect_sorted_rows(
        allowed_df, "page_id"
    ) == [(2,), (2,), (4,)]


def test_handles_empty_rules_or_pages(spark):
    pages_df = make_df(spark, PAGES, [(1, "x://a.test/")])
    empty_rules_df = make_df(spark, RULES, [])
    classified_df = classify_urls(pages_df, empty_rules_df, unlisted="block")
    assert collect_sorted_rows(classified_df) == [(1, "a.test", "/", None, "block")]
    assert classify_urls(
        make_df(spark, PAGES, []), make_df(spark, RULES, FILTER_RULES)
    ).isEmpty()
