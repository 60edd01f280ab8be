"""Weekly refreshes against plain Python, on a small graph over three weeks."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from rankflow.plans.refresh import refresh_weekly, week_of

WEEKS = [date(2026, 3, 2), date(2026, 3, 9), date(2026, 3, 23)]
# Link id, source, target, week; c is a target before it links itself, e is declared before anything links to it.
LINKS = [(1, "a", "b", 0), (1, "a", "b", 0), (2, "b", "a", 0), (3, "b", "c", 0), (4, "a", "a", 0), (5, "c", "d", 1), (6, "a", "b", 1), (7, "d", None, 1), (8, "e", "a", 2), (9, "f", "g", 2)]
PAGES = ["a", "b", "e", "e"]


def plain_refresh():
    out, ranks = {}, {}
    for k, week in enumerate(WEEKS):
        links = [(s, d) for _, s, d, w in {x for x in LINKS if x[3] <= k} if d is not None]
        declared = {*PAGES, *(s for s, _ in links)}
        before, ranks = ranks, {n: ranks.get(n, float(n in declared)) for n in declared | {d for _, d in links}}
        for step in range(1, 60):
            new = dict.fromkeys(ranks, 0.15)
            for s, d in links:
                new[d] += 0.85 * ranks[s] / sum(x == s for x, _ in links)
            settled = all(abs(new[n] - ranks[n]) <= 0.001 for n in new)
            ranks = new
            if settled:
                break
        out |= {(week, n): (r, before.get(n), step, settled) for n, r in ranks.items()}
    return out


def test_each_week_starts_from_the_last(spark):
    moments = [datetime(2026, 3, 2, tzinfo=timezone.utc), datetime(2026, 3, 15, 23, 59, 59, tzinfo=timezone.utc), datetime(2026, 3, 25, 12, tzinfo=timezone.utc)]
    links = spark.createDataFrame([(i, s, d, moments[w]) for i, s, d, w in LINKS], "link_id long, src string, dst string, ingested_at timestamp")
    pages = spark.createDataFrame([(p,) for p in PAGES], "node string")
    got = {(r.week, r.node): (r.rank, r.previous_rank, r.last_step, r.converged) for r in refresh_weekly(links, pages, 0.85).collect()}
    want = plain_refresh()
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == pytest.approx(want[key][0], abs=1e-12) and got[key][1] == (None if want[key][1] is None else pytest.approx(want[key][1], abs=1e-12))
        assert got[key][2:] == want[key][2:]
    assert refresh_weekly(links.limit(0), pages, 0.85).count() == 0


def test_weeks_start_on_monday_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        sunday, monday = (F.timestamp_seconds(F.lit(int(datetime(2026, 3, d, h, tzinfo=timezone.utc).timestamp()))) for d, h in ((8, 23), (9, 0)))
        assert spark.range(1).select(week_of(sunday).alias("s"), week_of(monday).alias("m")).first() == (WEEKS[0], WEEKS[1])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_link_delivered_again_in_a_later_week_counts_once(spark):
    # Records made up for the test: link 1 comes again a week later.
    rows = [(1, "a", "b", 2), (2, "a", "c", 2), (1, "a", "b", 9)]
    links = spark.createDataFrame([(i, s, d, datetime(2026, 3, day, tzinfo=timezone.utc)) for i, s, d, day in rows], "link_id long, src string, dst string, ingested_at timestamp")
    got = {(r.week, r.node): r["rank"] for r in refresh_weekly(links, links.select("src").toDF("node"), 0.85).collect()}
    assert len(got) == 6
    assert got[WEEKS[1], "b"] == pytest.approx(got[WEEKS[1], "c"], abs=1e-12)
