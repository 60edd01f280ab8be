"""Reports on crawled links against plain Python and hand-worked results, on small graphs."""

import pytest

from rankflow import settings
from rankflow.plans.clicks import click_depth, links_in_place, next_targets
from rankflow.plans.iterate import rank_until_settled
from rankflow.plans.repair import rank_repaired, repair_links
from rankflow.plans.reports import broken_links, write_crawl_list
from rankflow.plans.sites import self_promotion
from rankflow.sources.link_table import link_table_graph


def links(spark, rows):
    """Rows of (src, dst, anchor); the first record arrives twice."""
    rows = [(n, *row) for n, row in enumerate(rows)]
    return spark.createDataFrame(rows[:1] + rows, "link_id long, src string, dst string, anchor string")


def pages(spark, rows):
    """Rows of (node, host, status); the first page is listed twice."""
    return spark.createDataFrame(rows[:1] + rows, "node string, host string, http_status int")


def plain_ranks(pairs, declared, passes=lambda s, d: True):
    declared = {*declared, *(s for s, _ in pairs)}
    ranks = {n: float(n in declared) for n in declared | {d for _, d in pairs}}
    for _ in range(settings.MAX_STEPS):
        new = dict.fromkeys(ranks, 0.15)
        for s, d in pairs:
            if passes(s, d):
                new[d] += 0.85 * ranks[s] / sum(x == s for x, _ in pairs)
        moved, ranks = max(abs(new[n] - ranks[n]) for n in new), new
        if moved <= settings.TOLERANCE:
            break
    return ranks


@pytest.mark.parametrize("every", [2, 16])
def test_click_depth(spark, monkeypatch, every):
    monkeypatch.setattr(settings, "COMPACT_EVERY", every)
    chain = [(f"p{n}", f"p{n + 1}", None) for n in range(6)]
    web = links(spark, [*chain, ("p0", "b", None), ("p0", "a", None), ("b", "z", None), ("a", "z", None), ("z", "p0", None), ("p3", "p3", None), ("far", "p1", None), ("p0", None, None), ("lost", None, None)])
    known = pages(spark, [("alone", "h", None), ("p0", "h", 200)])
    got = {r.node: (r.depth, r.via) for r in click_depth(web, known, "p0").collect()}
    want = {"p0": (0, None), **{f"p{n}": (n, f"p{n - 1}") for n in range(1, 7)}, "a": (1, "p0"), "b": (1, "p0"), "z": (2, "a"), "far": (None, None), "alone": (None, None)}
    assert got == want
    assert {r.depth for r in click_depth(web, known, "no such page").collect()} == {None}
    assert click_depth(web.limit(0), known.limit(0), "p0").count() == 0


def test_click_rounds_leave_the_links_in_place(spark):
    """Only the pages reached last move to the links, which are neither shuffled nor sorted again."""
    placed = links_in_place(links(spark, [("a", "b", None), ("a", "c", None), ("b", "c", None), ("b", None, None)]))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = next_targets(placed, spark.createDataFrame([("b",), ("a",)], "node string"))
        above = found._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0].splitlines()
        rows = sorted(tuple(r) for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        placed.unpersist()
    join = next(n for n, line in enumerate(above) if "SortMergeJoin" in line)
    assert not any("Exchange" in line or "Sort [" in line for line in above[join:])
    assert rows == [("b", "a"), ("c", "a")]


def test_broken_links(spark):
    rows = [("a", "gone", "x"), ("a", "gone", "x"), ("a", "gone", "B"), ("a", "b", "y"), ("b", "gone", None), ("gone", "gone", ""), ("b", "a", None)]
    web, known = links(spark, rows), pages(spark, [("gone", "h", 404), ("a", "h", 200), ("b", "h", None)])
    run = rank_until_settled(link_table_graph(web, known), 0.85)
    ranks = plain_ranks([(s, d) for s, d, _ in rows], ["gone", "a", "b"])
    got = {(r.src, r.dst): (r.http_status, r.links, r.anchors, r.passed) for r in broken_links(run, web, known).collect()}
    assert got == {
        ("a", "gone"): (404, 3, ["B", "x"], pytest.approx(0.85 * 3 * ranks["a"] / 4)),
        ("b", "gone"): (404, 1, [], pytest.approx(0.85 * ranks["b"] / 2)),
        ("gone", "gone"): (404, 1, [""], pytest.approx(0.85 * ranks["gone"])),
    }


def test_crawl_list_numbers_a_large_host_over_several_tasks(spark):
    big = [f"HTTP://Big.example/{n:03d}" for n in range(300)]
    other = ["https://small.example", "https://small.example?q", "https://no host/", "http:///x", "ftp://f.example/", "https://s.example/a b", "https://s.example/\n", "https://seen.example/", "https://asked.example/"]
    ranks = spark.createDataFrame([(u, float(n % 7)) for n, u in enumerate(big + other)], "node string, rank double")
    web = links(spark, [("https://seen.example/", None, None)])
    known = pages(spark, [("https://asked.example/", "asked.example", 500), (big[0], "big.example", None)])
    folder = settings.new_run_dir(spark, "t-crawl")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few rows end in one task
        rows = write_crawl_list(ranks, web, known, folder).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert spark.read.parquet(f"{folder}/dealt").where("host = 'big.example'").select("part").distinct().count() > 1
    order = sorted(range(300), key=lambda n: (-(n % 7), big[n]))
    assert [r.node for r in sorted(rows, key=lambda r: r.position) if r.host == "big.example"] == [big[n] for n in order]
    assert sorted(r.position for r in rows if r.host == "big.example") == list(range(1, 301))
    assert {(r.host, r.position, r.node) for r in rows if r.host != "big.example"} == {("small.example", 1, other[0]), ("small.example", 2, other[1])}


def test_misspelt_links_are_repaired(spark):
    rows = [("http://a/", "HTTP://B//", None), ("http://a/", "http:// b", None), ("http://b", "http://a/", None), ("http://b", "http://A", None), ("http://b", "http://c", None), ("http://b", "", None), ("http://b", None, None)]
    web, known = links(spark, rows), pages(spark, [("http://b/", "b", 200), ("http://a/", "a", 200)])
    _, replaced = repair_links(web, known, settings.new_run_dir(spark, "t-repair"))
    assert sorted(tuple(r) for r in replaced.collect()) == [(0, "http://a/", "HTTP://B//", "http://b"), (1, "http://a/", "http:// b", "http://b"), (3, "http://b", "http://A", "http://a/")]
    fixed = [("http://a/", "http://b")] * 2 + [("http://b", "http://a/")] * 2 + [("http://b", "http://c"), ("http://b", "")]
    want = plain_ranks(fixed, ["http://b/", "http://a/"])
    got = {r.node: (r["rank"], r.repaired_links) for r in rank_repaired(web, known, 0.85).collect()}
    assert got == {n: (pytest.approx(r), {"http://b": 2, "http://a/": 1}.get(n, 0)) for n, r in want.items()}


def test_self_promotion(spark):
    host = {"a1": "a", "a2": "a", "b1": "b", "c1": "c"}
    pairs = [("a1", "a2"), ("a2", "a1"), ("a1", "b1"), ("a1", "b1"), ("b1", "b1"), ("c1", "b1"), ("b1", "a1"), ("x", "c1"), ("c1", "x")]
    web, known = links(spark, [(s, d, None) for s, d in pairs]), pages(spark, [(n, h, 200) for n, h in host.items()])
    whole = plain_ranks(pairs, host)
    own = plain_ranks(pairs, host, passes=lambda s, d: host.get(s, s) == host.get(d, d))
    got = {r.host: (r.pages, r["rank"], r.own_rank, r.linking_hosts) for r in self_promotion(web, known, 0.85).collect()}
    total = lambda ranks, h: pytest.approx(sum(r for n, r in ranks.items() if host.get(n) == h))
    assert got == {h: (n, total(whole, h), total(own, h), k) for h, n, k in (("a", 2, 1), ("b", 1, 2), ("c", 1, 0))}
