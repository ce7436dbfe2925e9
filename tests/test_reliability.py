"""Outages, price differences and trend outcomes, against plain loops and reference SQL."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tickyard.operators.asof import asof_join
from tickyard.plans import reliability

NOON = dt.datetime(2025, 6, 2, 12)
JOBS = [
    (reliability.source_outages, reliability.SOURCE_OUTAGES_SQL),
    (reliability.source_price_spread, reliability.SOURCE_PRICE_SPREAD_SQL),
    (reliability.trend_outcomes, reliability.TREND_OUTCOMES_SQL),
    (reliability.store_reconciliation, reliability.STORE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same(job(spark, folder), folder, sql)


def test_silences_equal_a_plain_loop(spark):
    draw = random.Random(1)
    times = {name: sorted(draw.choices(range(span), k=count)) for name, span, count in (("hot", 90_000, 6000), ("cold", 9_000, 90), ("once", 9, 1))}
    times["edge"] = [0, 30, 61, 61, 91]  # a pause of exactly 30 seconds is none
    rows = [(source, NOON + dt.timedelta(seconds=t)) for source, seconds in times.items() for t in seconds]
    arrivals = spark.createDataFrame(rows, "source string, ingest_ts timestamp").repartition(6)
    want = {(s, b - a) for s, seconds in times.items() for a, b in zip(seconds, seconds[1:]) if b - a > 30}
    found = [(r.source, r.silent_seconds) for r in reliability.silences(arrivals).collect()]
    assert set(found) == want and len(found) == sum(b - a > 30 for x in times.values() for a, b in zip(x, x[1:]))


def test_asof_join_of_one_hot_key_equals_a_search(spark):
    draw = random.Random(2)
    events = [("HOT" if draw.random() < 0.9 else "COLD", draw.randrange(40_000), draw.randrange(5)) for _ in range(8000)]
    asked = [(draw.choice(["HOT", "HOT", "COLD", "NONE"]), draw.randrange(-10, 40_100), n) for n in range(3000)]
    asked += [("HOT", None, 3000), (None, 5, 3001), asked[0]]
    right = spark.createDataFrame([*events, ("HOT", None, 9)], "k string, at long, v long")
    left = spark.createDataFrame(asked, "k string, t long, n long")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        found = asof_join(left, right, ["k"], "t", "at", "event", ties=["v"]).collect()
    finally:
        spark.conf.set(key, before)
    best = {}
    for k, at, v in sorted(events):
        best.setdefault(k, {})[at] = v
    times = {k: sorted(x) for k, x in best.items()}
    assert len(found) == len(asked)
    for r in found:
        place = bisect_right(times.get(r.k, []), r.t) if r.t is not None else 0
        want = (times[r.k][place - 1], best[r.k][times[r.k][place - 1]]) if place else None
        assert (tuple(r.event) if r.event else None) == want


def test_spread_ties_take_the_first_source(spark):
    rows = [("A", 5, "b", 0), ("A", 5, "a", 0), ("A", 7, "d", 1), ("A", 7, "c", 1), ("A", 9, "c", 0), ("B", 1, "a", 0), ("B", -1, "b", 0)]
    prices = spark.createDataFrame([(s, p, source, NOON + dt.timedelta(seconds=t)) for s, p, source, t in rows],
                                   "symbol string, price int, source string, timestamp timestamp")
    found = reliability.price_spread(prices.withColumn("price", F.col("price").cast("decimal(28,8)"))).collect()
    assert [(r.symbol, r.sources, int(r.low_price), int(r.high_price), r.low_source, r.high_source, r.spread_percent) for r in found] == [
        ("A", 4, 5, 7, "a", "c", 40.0)]


def test_reconciliation_of_repeated_and_missing_keys(spark):
    serving = [("A", 1, "x", "v"), ("A", 1, "x", "w"), ("B", 1, "x", "v"), ("C", 1, "x", None), ("D", 1, "x", "v"), ("D", 30, "x", "v")]
    analytical = [("A", 1, "x", "w"), ("A", 1, "x", "w"), ("B", 1, "x", "w"), ("C", 1, "x", None), ("E", 1, "x", "v"), ("D", 1, "y", "v")]
    rows = lambda data: spark.createDataFrame([(s, NOON + dt.timedelta(hours=h), k, v) for s, h, k, v in data],
                                              "symbol string, timestamp timestamp, kind string, values string")
    found = {r.day.day: tuple(r)[1:] for r in reliability.reconciled(rows(serving), rows(analytical)).collect()}
    assert found == {2: (1, 2, 1, 2), 3: (1, 0, 0, 0)}
