"""URL verdicts against a rule-by-rule comparison."""

from __future__ import annotations

import re

import pytest

from railyard.llm.urls import judge_urls, rule_table

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("example.org", "/en/", "allow"), ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("b.example.org", "", "block")]
URLS = [
    None, "", "no scheme", "http://", "http://org", "http://org/", "HTTPS://EXAMPLE.org/es/x?y#z", "http://a.example.org/en/12",
    "http://a.example.org/en/2", "http://notexample.org/es/1", "http://b.example.org", "http://c.b.example.org?q=/es/",
    "http://x.com/fr/1", "http://x.com/FR/1", "http://com/de/", "http://x.com/de", "ftp://user@x.com:80/de/", "http://organic/",
    "http://x.com/fr/1", "http://a..org/é\nx", "http://example.org/es/?u=http://x.com/fr/", "http://.org/",
]


def expected(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("rules", [RULES, RULES[:1], []])
def test_longest_fitting_rule_decides(spark, rules):
    many = URLS + [f"http://h{i}.example.{'org' if i % 2 else 'com'}/{'en' if i % 3 else 'de'}/{i}" for i in range(300)]
    df = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(many)], "id int, url string, verdict string, key int")
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(df.repartition(5), rule_table(spark, rules)).collect()}
    assert found == {i: expected(u, rules) for i, u in enumerate(many)}
    assert judge_urls(df.where("false"), rule_table(spark, rules)).count() == 0


def test_home_pages_of_one_domain_and_its_rules(spark):
    """Very many hosts share the key of their domain; each still finds the rules for it."""
    hosts = spark.range(20_000).selectExpr("id", "concat('http://h', id, '.com') as url")
    rules = rule_table(spark, [("com", "", "block"), ("h7.com", "", "allow")])
    found = {(r["rule"], r["verdict"]): r["count"] for r in judge_urls(hosts, rules).groupBy("rule", "verdict").count().collect()}
    assert found == {("com", "block"): 19_999, ("h7.com", "allow"): 1}
