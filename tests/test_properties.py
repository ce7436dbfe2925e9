"""Properties of the indicator and candle operators on generated price series."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_indicators import SCHEMA, brute
from tickyard.operators.candles import candles
from tickyard.operators.indicators import windowed_indicators

prices = st.lists(st.floats(min_value=0.01, max_value=1e6, allow_nan=False, allow_infinity=False), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=prices)
def test_indicators_follow_the_sequential_definition(spark, series):
    rows = [("X", p, 1_000 + i, 0, i) for i, p in enumerate(series)]
    r = windowed_indicators(spark.createDataFrame(rows, SCHEMA), "1 day").collect()[0]
    want = brute(series)
    for name, value in want.items():
        assert math.isclose(getattr(r, name), value, rel_tol=1e-9, abs_tol=1e-6 * max(series)), name
    assert 0 <= r.rsi <= 100
    assert r.bollinger_lower <= r.sma * (1 + 1e-12) and r.sma <= r.bollinger_upper * (1 + 1e-12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=prices)
def test_candle_laws(spark, series):
    import datetime as dt
    from decimal import Decimal

    t0 = dt.datetime(2024, 1, 1)
    rows = [("X", Decimal(f"{p:.8f}"), Decimal(1), t0 + dt.timedelta(seconds=i)) for i, p in enumerate(series)]
    df = spark.createDataFrame(rows, "symbol string, price decimal(28,8), volume decimal(28,8), timestamp timestamp")
    for r in candles(df, 60).collect():
        assert r.low_price <= r.open_price <= r.high_price and r.low_price <= r.close_price <= r.high_price
        assert float(r.low_price) - 1e-6 <= r.avg_price <= float(r.high_price) + 1e-6
        assert r.volatility >= 0
