"""URL rules and what redirects and canonical links make of them, against a plain version."""

import random
import re

import pytest

from cairn.llm import urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _split(url):
    found = re.match(r"(?s)[^:]*?(?::(?!//)[^:]*?)*://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def _own(url):
    host, path = _split(url)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def _expected(all_urls, links):
    group = {u: {u} for pair in links for u in pair}
    for a, b in links:
        both = group[a] | group[b]
        group.update(dict.fromkeys(both, both))
    verdicts = {}
    for u in all_urls:
        said = {_own(v)[1] for v in group.get(u, ())} - {None}
        verdicts[u] = _own(u)[1] or min(said, default="allow")
    return verdicts


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_verdicts_match_plain_version(spark, rules):
    rng = random.Random(3)
    hosts = ["a.example.net", "EXAMPLE.net", "example.com", "b.example.com", "c.org", "notnet", "x.info", "net", "y.info:80"]
    some = sorted({f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/de/', '/fr/', '/en'])}"
                   f"{rng.choice(['', str(rng.randint(0, 30)), '?u=http://b.net/', '#/de/'])}" for _ in range(500)})
    odd = ["", "no address", "mailto:a@example.net", "://net/", "a://b.net/\nc", "x:y://example.net/en/://z"]
    links = [tuple(rng.sample(some + ["http://gone.net/"], 2)) for _ in range(150)]
    rows = [(i, u) for i, u in enumerate([*some, *odd, *some[:20]])]
    found = urls.filter_urls(
        spark.createDataFrame([*rows, (-1, None)], "page_id long, url string"), rules,
        spark.createDataFrame([*links, (None, some[0]), (some[1], some[1]), links[0]], "a string, b string")).collect()
    assert len(found) == len(rows) + 1
    expected = _expected([u for _, u in rows], links)
    assert len({v for u, v in expected.items() if _own(u)[0] is None}) == 2
    for r in found:
        assert (r.host, r.path) == _split(r.url) and r.rule == _own(r.url)[0]
        assert r.verdict == (expected[r.url] if r.url is not None else "allow"), r


def test_links_of_pages(spark):
    pages = [("http://a/?x=1&y", '<head><LINK href="http://a/?x=1&amp;z" rel=canonical>'), (None, '<link rel="canonical" href="http://b/">'),
             ("http://c/", "<link rel='icon' href='http://c/i'><meta http-equiv='refresh' content='0; url=http://d/'>"),
             ("http://e/", "<link rel='canonical' href='/relative'>"), ("http://f/", None), ("http://g/", "")]
    found = urls.page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(map(tuple, found)) == [("http://a/?x=1&y", "http://a/?x=1&z"), ("http://c/", "http://d/")]


def test_empty_tables_and_clashing_names(spark, rules):
    no_links = spark.createDataFrame([], "a string, b string")
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    assert urls.filter_urls(pages, rules, no_links).first().verdict == "block"
    assert urls.filter_urls(pages, rules.limit(0), no_links).first().verdict == "allow"
    assert urls.filter_urls(pages.limit(0), rules, no_links).count() == 0
    with pytest.raises(ValueError, match="host"):
        urls.filter_urls(pages.selectExpr("url", "1 as Host"), rules, no_links)
