"""URL verdicts against a plain search through the list."""

import random

from spikewatch.llm.queries import URL_RULES
from spikewatch.llm.url_filter import judge_urls


def plain(url, rules, otherwise="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        n = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:n])
        path = rest[n:].split("?")[0].split("#")[0]
    fit = [(len(h + p), h + p, v) for h, p, v in rules
           if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=(0, None, otherwise))
    return host, path, best[1], best[2]


def test_verdicts_equal_a_plain_search(spark):
    rng = random.Random(6)
    urls = [None, "", "no scheme", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?a=/b",
            "https://xexample.com/en/", "https://a.net?x=/es/", "ftp://b.NET/es/#t", "x://y://net/fr/", "http://é.net/fr/\n"]
    part = lambda *xs: rng.choice(xs)
    urls += [f"http{part('', 's')}://{part('', 'www.', 'm.a.')}{part('example', 'site', 'Other')}.{part('com', 'net', 'org')}"
             f"{part('', '/')}{part('', 'en', 'es/', 'fr/', 'en/')}{part('', '12', '?q=1', '#x')}" for _ in range(400)]
    long_list = URL_RULES + [(f"host{i}.org", "/" + "p" * (i % 5), "block") for i in range(3_000)] + [("site.org", "", "block")]
    urls += [f"http://w.host{i}.org/pppppp" for i in range(0, 3_100, 7)]
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(urls)] + [(0, None, "h", 1)],
                                  "page_id long, url string, host string, verdict int")
    for rules in (URL_RULES, long_list):
        got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
        assert len(got) == len(urls) + 1
        for r in got:
            assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id], rules), urls[r.page_id]
    assert judge_urls(pages.limit(0), spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).count() == 0


def test_very_long_urls(spark):
    """A made-up host of 30,000 labels and a path of 60,000 characters."""
    urls = ["http://" + "a." * 30_000 + "net/es/1", "http://www.example.com/en/" + "x/" * 30_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).collect()
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id], URL_RULES)
