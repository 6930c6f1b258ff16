"""Token-indexed rule lookup returns the same verdicts as evaluating every rule."""

from __future__ import annotations

import random
import re

from seriesflow import plain_sql
from seriesflow.llm.queries import url_verdicts
from seriesflow.llm.url_filter import index_rules, classify_urls
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_corpus_df

RULES_SCHEMA = "rule string, pattern string, verdict string, priority int"


def matches_pattern(start_anchor, body, end_anchor, url):
    wildcards = {"*": ".*", "^": "([^a-z0-9]|^|$)"}
    regex = "".join(
        wildcards.get(character, re.escape(character)) for character in body
    )
    anchor_regex = {"": "", "|": "^", "||": r"^([^/?#]*\.)?"}[start_anchor]
    return re.search(anchor_regex + regex + ("$" if end_anchor else ""), url)


def test_verdicts_match_sql(spark, corpus):
    assert_matches_sql(
        url_verdicts(spark, corpus), plain_sql.load("url_verdicts"), corpus
    )


def test_longest_site_rule_takes_precedence(spark, odd_corpus):
    verdicts = {
        row.page_id: tuple(row[1:5])
        for row in url_verdicts(spark, odd_corpus).collect()
    }
    assert verdicts[0] == verdicts[2] == ("", "", None, "allow")
    assert verdicts[3] == ("org", "", None, "allow")
    assert verdicts[7] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert verdicts[8] == ("notexample.org", "/es/1", "org/", "allow")
    assert verdicts[13] == ("ads-1.a.com", "/fr/", "com/fr/", "allow")
    assert verdicts[14] == ("m.ads.net", "", None, "block")


def test_random_patterns_match_brute_force(spark):
    rng = random.Random(0)
    words = ["a", "b", "ab", "ba", "c1"]

    def join_random_words(separators, n_words):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )[:-1]

    patterns = [
        (
            rng.choice(["", "|", "||"]),
            join_random_words("./^*$", rng.randint(2, 3)),
            rng.choice(["", "|"]),
        )
        for _ in range(150)
    ]
    rules = [(str(n), "".join(parts), "block", n) for n, parts in enumerate(patterns)]
    urls = [join_random_words("./$?", 5) for _ in range(400)]
    pages = make_corpus_df(
        spark, "pages", [(n, f"http://{url}") for n, url in enumerate(urls)]
    )
    classified = classify_urls(
        pages,
        spark.createDataFrame([*rules, ("bad", None, "block", 999)], RULES_SCHEMA),
    )
    matches = [
        [str(n) for n, parts in enumerate(patterns) if matches_pattern(*parts, url)]
        for url in urls
    ]
    assert 50 < sum(map(bool, matches)) < 400
    assert_rows_equal(
        classified.select("page_id", "rule"),
        enumerate((rule_ids or [None])[-1] for rule_ids in matches),
    )


def test_many_wildcards_on_a_very_long_url(spark):
    long_url = "http://" + "a." * 5_000 + "org" + "/a" * 50_000
    patterns = ["/a/*/a/*/a/*/a/*x|", "||a.*/a/*/a/*/a/*y"]
    rules = spark.createDataFrame(
        [(pattern, pattern, "block", 0) for pattern in patterns], RULES_SCHEMA
    )
    pages = make_corpus_df(
        spark, "pages", enumerate(long_url + suffix for suffix in ("", "/xx", "/xy"))
    )
    assert_rows_equal(
        classify_urls(pages, rules).select("page_id", "rule"),
        enumerate([None, *patterns]),
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    patterns = ["||shop.example.org/en/1", "/en/*.org^", "banner*"]
    rules = spark.createDataFrame(
        [(None, pattern, "block", 0) for pattern in patterns], RULES_SCHEMA
    )
    tokens = ["org"] * 4 + ["en"] * 3 + ["shop"] * 2 + ["example"]
    index = index_rules(rules, spark.createDataFrame(zip(tokens), "token string"))
    assert_rows_equal(
        index.select("pattern", "token"), zip(patterns, ["example", "en", ""])
    )
