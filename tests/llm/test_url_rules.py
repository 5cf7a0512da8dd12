"""URL rules against a plain scan over all rules."""

from climaframe.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/de/", "block"), ("a.com", "/", "allow"), ("a.com", "/de/x", "block")]
URLS = [None, "", "no scheme", "https://Example.ORG/es/1?x=/en/1", "http://www.example.org/en/12#top", "http://org",
        "http://org/", "http://a.com/de/xy", "http://b.a.com/de/", "http://ba.com/de/", "http://ba.com/fr/",
        "x://h.org/a://b.com/de/", "http://notexample.org/es/", "http:///de/", "ftp://É.org/é", "http://a.com?/de/x",
        "http://u@a.com:80/", "http://....com/de/", "http://example.org/en/\n1", "http://org./"]


def brute_force(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fits)[2:] if fits else (None, "allow")
    return host, path, rule, verdict


def test_every_url_gets_the_longest_fitting_rule(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: brute_force(u) for i, u in enumerate(URLS)}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, rules, default="block").collect()] == [(1, "a.com", "/", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
