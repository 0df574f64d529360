"""URL verdicts against a check of every rule for every URL."""

from __future__ import annotations

import random

from corpusflow.llm.url_rules import with_url_verdict


def by_hand(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), v, h + p) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_matches_every_rule_tried(spark):
    rng = random.Random(5)
    hosts = ["org", "com", "example.org", "a.example.org", "b.com", "xb.com", "éa.org"]
    paths = ["/", "/e", "/en/", "/en/1", "/en/1é", "/fr/"]
    rules = sorted({(rng.choice(hosts), rng.choice(paths), "") for _ in range(25)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p, _ in rules]
    urls = [None, "", "no scheme", "http://", "https://ORG/", "http://x.example.org", "http://.org/", "http://a..org/en/", "x://y://b.com/fr/\n?", "http://b.com?u=http://org/"]
    for _ in range(400):
        sub = rng.choice(["", "www.", "A.", "m.x."])
        urls.append(f"http://{sub}{rng.choice(hosts)}{rng.choice([*paths, '', '/en/12', '/En/'])}{rng.choice(['', '?q=/en/', '#/'])}")
    urls += urls[:50]
    pages = spark.createDataFrame([(u, k) for k, u in enumerate(urls)], "url string, rule int")
    got = with_url_verdict(pages.withColumn("id", pages.rule), spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = {r.id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert [rows[k] for k in range(len(urls))] == [by_hand(u, rules) for u in urls]
    assert got.columns == ["url", "id", "host", "path", "rule", "verdict"]


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    assert [(r.rule, r.verdict) for r in with_url_verdict(pages, rules).collect()] == [(None, "allow")]
    assert with_url_verdict(pages.limit(0), rules).count() == 0
