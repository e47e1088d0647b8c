"""Verdicts on page addresses and links of vectors, on small tables made up for the tests."""

from __future__ import annotations

import re

import numpy as np

from shelfrank.llm import urls, vector_links


def test_longest_rule_decides(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "bad.org", "/x/")]
    pages = [(1, "http://A.bad.ORG/x/1?q#f"), (2, "https://bad.org/y"), (3, "http://notbad.org"), (4, None), (5, "no address"), (6, "http://u.net/a\nb")]
    pages += [(10 + i, "http://bad.org/x/{}".format(i)) for i in range(20)] + [(40 + i, "http://s{}.org/long/path/{}".format(i, i)) for i in range(20)]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.bad.org", "/x/1", "bad.org/x/", "block")
    assert (got[2].rule, got[3].rule, got[3].path) == ("org/", None, "")
    assert (got[4].host, got[5].host, got[6].path) == ("", "", "/a\nb")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_rules_equal_a_plain_search(spark):
    """Hosts and rules of odd addresses, against a search in plain Python."""
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "bad.org", "/x/"), urls.Rule("block", "net", "/x/")]
    starts, hosts = ["http://", "://", "", "a://b://"], ["bad.org", "BAD.org", "a.bad.org", "xbad.org", "net", "w.net", "", "é.org"]
    pages = [s + h + t for s in starts for h in hosts for t in ["", "/", "/x/", "/x", "?/x/", "#/x/", "/x/?a=/x/", "/X/"]]

    def plain(url):
        rest = url.partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        return host, path, max(fits, key=lambda r: len(r.text)) if fits else None

    got = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), rules).collect()
    assert len(got) == len(pages)
    for row in got:
        host, path, rule = plain(pages[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.text)
        assert row.verdict == rule.verdict if rule else row.verdict in ("allow", "block")


def test_an_ending_known_from_one_kind_of_rule_does_not_decide(spark):
    """Only long numbered paths are blocked; plain addresses with an ending that rules only block stay allowed."""
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "bad.org", "/"), urls.Rule("block", "net", "/x/")]
    long_path = "/x/{0}/{0}/{0}?a={0}&b={0}"
    pages = [("http://s{}.org/page".format(i), "allow") for i in range(60)]
    pages += [("http://s{}.bad.org".format(i) + long_path.format(i * 1234567), "block") for i in range(30)]
    pages += [("http://s{}.net".format(i) + long_path.format(i * 1234567), "block") for i in range(30)]
    pages += [("http://s{}.net/page".format(i), "allow") for i in range(60)]
    df = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(pages)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(df, rules).collect()}
    assert [got[i] for i in range(len(pages))] == [verdict for _, verdict in pages]


def test_graph_lookup_finds_nearly_all_links():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(400, 24))
    vectors = centres[rng.integers(0, 400, 6000)] + rng.normal(size=(6000, 24)) * 0.2
    graph = vector_links.Graph(np.arange(6000), np.ones(6000, np.int64), vectors)
    found = set(zip(*map(np.ndarray.tolist, vector_links.looked_up(graph, graph.exact[:1000], 0.9))))
    true = {(i, j) for i, j in np.argwhere(graph.exact[:1000] @ graph.exact.T >= 0.9).tolist()}
    assert found <= true and len(found) >= 0.98 * len(true)


def test_links_and_components(spark):
    data = [(1, [1.0, 0.0]), (2, [0.95, 0.3]), (3, [0.75, 0.66]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [2.0, 0.0]), (8, [1.0, 0.0]), (9, [None, 1.0]), (10, [1.0])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.similar_vectors(df).collect()}
    assert got == {1: (3, 1), 2: (4, 1), 3: (1, 1), 7: (3, 1), 8: (3, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 9: (0, 9), 10: (0, 10)}
    assert vector_links.similar_vectors(df.limit(0)).count() == 0
