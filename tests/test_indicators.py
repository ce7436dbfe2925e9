"""Windowed indicators: golden cases, and a brute-force sequential check over real ticks."""

from __future__ import annotations

import math

import pytest

from tickyard.operators.indicators import windowed_indicators

SCHEMA = "symbol string, price double, timestamp long, kafka_partition int, kafka_offset long"


def brute(prices: list[float]) -> dict[str, float]:
    n = len(prices)
    k = min(14, n)

    def ema(alpha: float) -> float:
        e = prices[0]
        for x in prices[1:]:
            e = x * alpha + e * (1 - alpha)
        return e

    tail = prices[-k:]
    sma = sum(tail) / k
    sd = math.sqrt(sum((x - sma) ** 2 for x in tail) / k)
    if n <= 14:
        rsi = 50.0
    else:
        d = [prices[i + 1] - prices[i] for i in range(14)]
        g = sum(max(x, 0) for x in d) / 14
        loss = sum(max(-x, 0) for x in d) / 14
        rsi = 100.0 if loss == 0 else 100 - 100 / (1 + g / loss)
    macd = 0.0 if n < 26 else ema(2 / 13) - ema(2 / 27)
    return {"sma": sma, "ema": ema(2 / (k + 1)), "rsi": rsi, "macd": macd,
            "bollinger_upper": sma + 2 * sd, "bollinger_lower": sma - 2 * sd}


GOLDEN = [
    ([7], (7, 7, 50, 0, 7, 7)),
    ([10, 12, 11], (11, 11, 50, 0, 12.632993, 9.367007)),
    (list(range(1, 15)), (7.5, 8.511557, 50, 0, 15.562258, -0.562258)),
    (list(range(1, 16)), (8.5, 9.376683, 100, 0, 16.562258, 0.437742)),
    (list(range(15, 0, -1)), (7.5, 6.623317, 0, 0, 15.562258, -0.562258)),
    ([5] * 15, (5, 5, 100, 0, 5, 5)),
    (list(range(1, 16)) + [1], (8.428571, 8.259792, 100, 0, 16.733967, 0.123176)),
    ([10, 12] * 7 + [10], (11, 10.803331, 50, 0, 13, 9)),
    (list(range(1, 26)), (18.5, 18.709587, 100, 0, 26.562258, 10.437742)),
    (list(range(1, 27)), (19.5, 19.681642, 100, 5.259225, 27.562258, 11.437742)),
]


@pytest.mark.parametrize("prices,expected", GOLDEN)
def test_golden_windows(spark, prices, expected):
    rows = [("X", float(p), 1_000 + i, 0, i) for i, p in enumerate(prices)]
    got = windowed_indicators(spark.createDataFrame(rows, SCHEMA), "20 seconds").collect()
    assert len(got) == 1
    r = got[0]
    values = (r.sma, r.ema, r.rsi, r.macd, r.bollinger_upper, r.bollinger_lower)
    assert all(abs(a - b) < 1e-6 for a, b in zip(values, expected)), values
    assert r.price_count == len(prices) and r.current_price == prices[-1]
    assert r.processed_at == 20_000 and r.window_start == 1_000


def test_window_without_positive_prices_gives_no_row(spark):
    rows = [("X", 0.0, 1_000, 0, 1), ("X", -1.0, 1_001, 0, 2)]
    assert windowed_indicators(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_bounds_include_non_positive_ticks(spark):
    rows = [("X", -1.0, 1_000, 0, 1), ("X", 5.0, 2_000, 0, 2), ("X", 0.0, 3_000, 0, 3)]
    r = windowed_indicators(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (r.window_start, r.window_end, r.price_count) == (1_000, 3_000, 1)


def test_long_window_closed_form_matches_sequential_fold(spark):
    prices = [100 + math.sin(i / 7) * 5 + (i % 3) for i in range(400)]
    # Equal timestamps are ordered by partition and offset; offsets are shuffled on purpose.
    rows = [("X", p, 5_000 + i // 3, (i * 7) % 3, i) for i, p in enumerate(prices)]
    ordered = [p for _, p, *_ in sorted(rows, key=lambda r: (r[2], r[3], r[4]))]
    got = windowed_indicators(spark.createDataFrame(rows, SCHEMA), "1 day").collect()[0]
    want = brute(ordered)
    for name, value in want.items():
        assert math.isclose(getattr(got, name), value, rel_tol=1e-9, abs_tol=1e-9), name


def test_positions_of_one_hot_group_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from tickyard.operators.positions import ordered_positions

    n = 20_000
    # One symbol holds almost every row; a few rows of another symbol sit in between.
    rows = spark.range(n).select(
        F.when(F.col("id") % 1000 == 7, F.lit("COLD")).otherwise(F.lit("HOT")).alias("symbol"),
        (F.col("id") * 7919 % n).alias("t"),
    ).repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        spread = rows.repartitionByRange("symbol", "t").where(F.col("symbol") == "HOT")
        assert spread.select(F.spark_partition_id()).distinct().count() > 1
        out = ordered_positions(rows, ["symbol"], ["t"]).collect()
    finally:
        spark.conf.set(key, before)
    hot = sorted((r for r in out if r.symbol == "HOT"), key=lambda r: r.t)
    assert [r._pos for r in hot] == list(range(len(hot)))
    assert all(r._rpos == len(hot) - 1 - r._pos and r._n == len(hot) for r in hot)
    cold = sorted((r for r in out if r.symbol == "COLD"), key=lambda r: r.t)
    assert [r._pos for r in cold] == list(range(len(cold)))
