"""Address rules and host reputation, on addresses made for the test."""

from __future__ import annotations

from fraudscope.llm.host_reputation import host_reputation, judged_urls

RULES = [("allow", "org", "/"), ("block", "a.org", "/es/"), ("block", "a.org", "/es/x"), ("allow", "a.org", "/es/xy"), ("block", "com", "/bad"), ("allow", "com", "/good")]


def test_parts_of_addresses_and_the_longest_rule(spark):
    cases = {
        "http://WWW.A.org/es/1?q#f": ("www.a.org", "/es/1", "a.org/es/", "block"),
        "https://a.org/es/xyz": ("a.org", "/es/xyz", "a.org/es/xy", "allow"),
        "https://ba.org/es/": ("ba.org", "/es/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.org?x=/es/": ("a.org", "", None, "allow"),
        "http://a.org#://b.com/bad": ("a.org", "", None, "allow"),
        "x://É.Org/ES/?://c": ("É.org", "/ES/", "org/", "allow"),
        "://c.com/BAD\n/x": ("c.com", "/BAD\n/x", None, "allow"),
        "no scheme.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http:///org/": ("", "/org/", None, "allow"), "h://" + "a" * 100_000 + ".org/" + "b" * 100_000: ("a" * 100_000 + ".org", "/" + "b" * 100_000, "org/", "allow"),
    }
    rows = [(i, url, "x", "y", "z") for i, url in enumerate(cases)] + [(0, next(iter(cases)), None, None, None)]
    got = judged_urls(spark.createDataFrame(rows, "page_id long, url string, host string, fit string, bad string"), RULES).collect()
    assert len(got) == len(rows)
    expected = list(cases.values())
    assert all(tuple(r)[1:] == expected[r.page_id] for r in got)
    assert judged_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    assert {r.verdict for r in judged_urls(spark.createDataFrame(rows[:3], "page_id long, url string, host string, fit string, bad string"), []).collect()} == {"allow"}


def test_hosts_with_many_bad_pages_are_blocked(spark):
    urls = [f"http://spam.farm.com/bad/{i}" for i in range(60)] + ["http://spam.farm.com/unknown", "http://other.farm.com/unknown"]
    for h in range(30):
        urls += [f"http://h{h}.site{h}.com/good/{i}" for i in range(10)] + [f"http://h{h}.site{h}.com/unknown"]
    urls += ["http://new.net/unknown", "http://once.com/bad", "http://once.com/unknown"]
    got = {r.host: r.verdict for r in judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).where("rule IS NULL").collect()}
    assert got["spam.farm.com"] == "block"
    assert all(got[f"h{h}.site{h}.com"] == "allow" for h in range(30)) and got["new.net"] == "allow"


def test_shares_are_shrunk_towards_the_levels_above(spark):
    counts = {"a.x.com": (40, 36), "b.x.com": (1, 0), "c.y.com": (40, 2), "d.y.com": (0, 0), "e.z.co.uk": (30, 3), "f.co.uk": (3, 3), "10.0.0.1": (5, 0)}
    rows = [(h, int(i < bad)) for h, (n, bad) in counts.items() for i in range(n)] + [("d.y.com", None), (None, 1)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert {h: (r.pages, r.bad) for h, r in got.items()} == counts
    assert 0.5 < got["a.x.com"].share < 0.9 and 0.2 < got["b.x.com"].share < got["a.x.com"].share
    assert 2 / 40 < got["c.y.com"].share < got["d.y.com"].share < got["b.x.com"].share
    assert got["d.y.com"].deviation > got["c.y.com"].deviation
