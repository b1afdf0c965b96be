import random

from vitrina.llm.components import connected_components
from vitrina.llm.url_filters import Rule, judge_pages, page_links

RULES = [Rule("net", "/", "block"), Rule("a.net", "/en/", "allow"), Rule("b.com", "/x", "block")]


def test_components_equal_a_search(spark):
    rng = random.Random(8)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)]
    edges += [(1000 + i, 1001 + i) for i in range(70)] + [(7000, 7000 + i) for i in range(60)] + [(None, 4), (5000, 5000)]
    labels = {n: n for e in edges if None not in e for n in e}
    for _ in labels:
        before = dict(labels)
        for a, b in edges:
            if a is not None:
                labels[a] = labels[b] = min(labels[a], labels[b])
        if before == labels:
            break
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == labels and len(found) == len(labels)


def test_verdicts(spark):
    canonical = '<head><LINK href="http://old.net/page" rel="canonical"></head>'
    refresh = "<meta http-equiv='refresh' content='0; url=/two'>"
    pages = [
        (0, "http://WWW.A.net/de/1?q#f", None),
        (1, "http://a.net/en/1", None),
        (2, "http://c.org/mirror", canonical),  # alias of a blocked address
        (3, "http://c.org/one", refresh),  # alias of page 4
        (4, "https://c.org/two#part", None),  # redirected to by a blocked and an allowed page
        (5, None, canonical),
        (6, "no scheme.net/", canonical),
        (7, "http://nota.com", ""),
        (8, "http://xnet/", None),
        (9, "http://old.net/page", None),
        (9, "http://old.net/page", None),
    ]
    redirects = [("http://a.net/en/1", "http://c.org/two"), ("http://b.com/x1", "http://c.org/two"), (None, "http://c.org/two")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, verdict string")
    out = judge_pages(table, RULES, spark.createDataFrame(redirects, "source string, target string")).collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in out) == [
        (0, "net/", "block"), (1, "a.net/en/", "allow"), (2, None, "block"), (3, None, "allow"), (4, None, "allow"),
        (5, None, "allow"), (6, None, "allow"), (7, None, "allow"), (8, None, "allow"), (9, "net/", "block"), (9, "net/", "block"),
    ]
    assert {r.page_id: r.reason for r in out} == {
        i: "rule" if i in (0, 1, 9) else "alias" if i == 2 else "default" for i in range(10)
    }
    parts = {r.page_id: (r.host, r.path) for r in out}
    assert parts[0] == ("www.a.net", "/de/1") and parts[5] == parts[6] == ("", "") and parts[7] == ("nota.com", "")
    assert judge_pages(table.limit(0), RULES, spark.createDataFrame([], "source string, target string")).count() == 0


def test_relative_links_follow_the_page(spark):
    links = {"//b.org/x": "http://b.org/x", "/top": "http://a.com/top", "page.html": "http://a.com/dir/page.html",
             "?p=2": "http://a.com/dir/me?p=2", "HTTPS://c.org": "HTTPS://c.org"}
    pages = [("https://A.com/dir/me?q#f", f'<link rel="canonical" href="{target}">') for target in links]
    pages.append(("http://a.com", '<link rel="canonical" href="page.html">'))
    out = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.target for r in out) == sorted([*links.values(), "http://a.com/page.html"])
