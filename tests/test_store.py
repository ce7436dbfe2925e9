"""Stored-table queries against reference SQL on the regular and the odd data."""

from __future__ import annotations

import json

import pytest

from tests.oracle import assert_same
from tickyard.plans import maintenance, store

CASES = [
    (store.latest_quotes, store.LATEST_QUOTES_SQL, False),
    (store.volatility_analysis, store.VOLATILITY_ANALYSIS_SQL, True),
    (store.market_overview, store.MARKET_OVERVIEW_SQL, False),
    (store.table_stats, store.TABLE_STATS_SQL, False),
    (store.latest_prices, store.LATEST_PRICES_SQL, True),
    (store.price_history, store.PRICE_HISTORY_SQL, True),
    (store.latest_indicators, store.LATEST_INDICATORS_SQL, False),
    (store.recent_anomalies, store.RECENT_ANOMALIES_SQL, True),
    (store.indicator_history, store.INDICATOR_HISTORY_SQL, True),
    (store.top_gainers, store.TOP_GAINERS_SQL, True),
    (store.top_gainers_by_symbol, store.TOP_GAINERS_BY_SYMBOL_SQL, True),
    (store.critical_alerts, store.CRITICAL_ALERTS_SQL, True),
    (store.rsi_zones, store.RSI_ZONES_SQL, False),
    (store.macd_trends, store.MACD_TRENDS_SQL, False),
    (store.price_directions, store.PRICE_DIRECTIONS_SQL, False),
    (store.price_series, store.PRICE_SERIES_SQL, False),
    (store.symbol_dashboard, store.SYMBOL_DASHBOARD_SQL, False),
    (store.market_summary, store.MARKET_SUMMARY_SQL, False),
    (store.price_analytics_report, store.PRICE_ANALYTICS_REPORT_SQL, True),
    (store.recent_market_trends, store.RECENT_MARKET_TRENDS_SQL, True),
    (maintenance.price_aggregates, maintenance.PRICE_AGGREGATES_SQL, False),
    (maintenance.preferred_source_ticks, maintenance.PREFERRED_SOURCE_TICKS_SQL, False),
    (maintenance.price_store_compaction, maintenance.PRICE_STORE_COMPACTION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, data, job, sql, ordered):
    folder = request.getfixturevalue(data)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_export_documents_parse_with_nulls(spark, sf001):
    rows = store.export_prices_json(spark, sf001).collect()
    assert rows
    docs = [json.loads(r.json) for r in rows]
    assert all(set(d) == {"symbol", "price", "timestamp", "volume", "high_24h", "low_24h", "change_24h", "source"}
               for d in docs)
    assert all(d["timestamp"].endswith("+00:00") for d in docs)
    assert any(d["volume"] is None for d in docs) or all(isinstance(d["volume"], float) for d in docs)


def test_latest_prices_symbol_list(spark, sf001):
    got = store.latest_prices(spark, sf001, symbols=[" btcusdt ", "ab", "BTC-USD"]).collect()
    assert [r.symbol for r in got] == ["BTCUSDT"]
    assert store.latest_prices(spark, sf001, symbols=["ab"]).count() == 0


def test_compaction_is_idempotent(spark, sf001):
    from tickyard.sources.tables import read_table
    current = read_table(spark, sf001, "price_store")
    updates = maintenance.raw_updates(read_table(spark, sf001, "raw_price_store"))
    once = maintenance.compact_prices(current, updates)
    twice = maintenance.compact_prices(once.withColumn("id", once["price"]), updates)
    assert once.exceptAll(twice.select(*once.columns)).count() == 0


def test_unknown_period_gives_no_rows(spark, sf001):
    assert store.price_analytics_report(spark, sf001, period=7).count() == 0
    assert store.volatility_analysis(spark, sf001, symbols=[]).count() == 0
