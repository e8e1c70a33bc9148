"""The trie against trying every rule, and URLs in odd forms."""

from __future__ import annotations

import random

from strataflow.llm.url_rules import Rule, RuleTrie, judge_urls

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"), Rule("block", "b.net", "")]


def try_all(rules, host, path):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (r.host.count("."), len(r.path), r.verdict), default=None)


def test_trie_against_all_rules():
    draw = random.Random(3)
    hosts = [".".join(draw.choices(["a", "b", "com", "net", ""], k=draw.randint(1, 4))) for _ in range(60)]
    paths = ["/".join(draw.choices(["", "en", "e", "es"], k=draw.randint(1, 4))) for _ in range(60)]
    rules = [Rule(draw.choice(["allow", "block"]), h, p) for h, p in zip(hosts[:25], paths[:25])]
    trie = RuleTrie(rules)
    for host in hosts:
        for path in paths:
            assert trie.match(host, path) == try_all(rules, host, path)


def test_urls_in_odd_forms(spark):
    urls = {
        "http://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/#a": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://m.example.com/EN/": ("m.example.com", "/EN/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "x://y.net/es/://z": ("y.net", "/es/://z", "net/es/", "block"),
        "http://b.net?q": ("b.net", "", "b.net", "block"),
        "no scheme.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, 7) for u in urls] * 2, "url string, verdict int")
    got = judge_urls(rows, RULES).collect()
    assert len(got) == 2 * len(urls)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls
    assert judge_urls(rows.limit(0), RULES).collect() == []
