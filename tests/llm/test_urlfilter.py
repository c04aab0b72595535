import re

from quiver.llm.queries import URL_RULES
from quiver.llm.urlfilter import judge_urls

URLS = [
    None, "", "no scheme", "https://", "http://A.Example.COM/en/1?x#y", "http://www.example.com/en/1", "http://example.com",
    "http://example.com/EN/", "ftp://x.net/es/a", "http://net/fr/", "http://anet/fr/", "http://notexample.com/en/", "//example.com/en/",
    "x://a.b.c.www.example.com/en/?", "http://example.com?/en/", "http://example.com#/", "http://a://b.net/es/", "http://x.net/e\ns/",
    "http://" + "a." * 3000 + "net/es/" + "p/" * 30000, "http://x.org/en/",
]


def judged(url):
    """Host, path, rule and verdict by trying every rule."""
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]) if parts else ""
    path = parts[2] if parts else ""
    fits = [r for r in URL_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_equal_those_of_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "x", None) for i, u in enumerate(URLS)], "page_id int, url string, host string, rule string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {i: judged(u) for i, u in enumerate(URLS)}
    assert sorted(r["page_id"] for r in judge_urls(pages.union(pages), rules).collect()) == sorted([*range(len(URLS))] * 2)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
