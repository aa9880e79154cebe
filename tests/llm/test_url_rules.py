from quarry.llm.url_rules import CRAWL_RULES, Rule, RuleTrie, judge_urls

URLS = [
    ("http://WWW.Example.com/en/1?q=/x", "www.example.com/en/", "allow"), ("https://a.example.com/en/2#f", "example.com/en/", "block"),
    ("https://example.com/de/", "com/", "allow"), ("http://com/", "com/", "allow"), ("http://example.com", None, "allow"),
    ("http://x.net/es/", "net/es/", "block"), ("http://x.net/es", None, "allow"), ("http://x.net/en/es/", None, "allow"),
    ("http://telecom/", None, "allow"), ("example.com/en/", None, "allow"), ("", None, "allow"), (None, None, "allow"),
    ("http://x.net/fr/a\nb", "net/fr/", "block"), ("x://http://y.com/", None, "allow"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "old", "old") for i, (u, _, _) in enumerate(URLS)],
                                  "page_id long, url string, rule string, html string")
    rows = judge_urls(pages.unionAll(pages), CRAWL_RULES).collect()
    assert len(rows) == 2 * len(URLS)
    for row in rows:
        assert (row.rule, row.verdict) == URLS[row.page_id][1:], row
        assert row.html == "old"
    assert judge_urls(pages.limit(0), CRAWL_RULES).collect() == []


def brute_force(rules, host, path):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (r.host.count("."), len(r.path), r.verdict == "block"), default=None)


def test_trie_equals_trying_every_rule():
    paths = ["/", "/a", "/a/", "/a/b", "/ab/", ""]
    rules = [Rule(v, h, p) for v, h, p in zip(["allow", "block"] * 9, ["c", "b.c", "a.b.c"] * 6, paths * 3)]
    rules.append(Rule("allow", "b.c", "/a"))
    trie = RuleTrie(rules)
    for host in ("c", "b.c", "a.b.c", "x.a.b.c", "bc", ""):
        for path in paths + ["/a/bc/d", "/abc", "//a"]:
            assert trie.match(host, path) == brute_force(rules, host, path), (host, path)
