"""Venue frame normalizers on hand-made frames, including malformed ones."""

from __future__ import annotations

import datetime as dt

from tickyard.operators import frames as fr

T0 = dt.datetime(2024, 1, 1, 0, 0, 5, tzinfo=dt.timezone.utc)
SCHEMA = "frame_id long, venue string, received_at timestamp, body string"


def _frames(spark, venue, bodies):
    return spark.createDataFrame([(i, venue, T0, b) for i, b in enumerate(bodies)], SCHEMA)


def test_binance(spark):
    good = '{"s":"BTCUSDT","c":"100.5","P":"-2.6","v":"10","h":"105","l":"95","E":1704067200000}'
    bad = ['{"result":null,"id":1}', '{"s":"X","c":"abc","P":"1","v":"1","h":"1","l":"1","E":1}',
           '{"s":"X","c":"1","P":"1","v":"1","h":"1","l":"1"}', '[1,2]', 'not json',
           '{"s":"X","c":"1","P":"1","v":"1","h":"1","l":"1","E":1.5}']
    rows = fr.binance_ticks(_frames(spark, "binance", [good] + bad)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.symbol, r.price, r.price_change, r.volume, r.high, r.low, r.timestamp, r.source) == (
        "BTCUSDT", 100.5, -2.6, 10.0, 105.0, 95.0, 1704067200000, "binance_websocket")


def test_coinbase(spark):
    good = ('{"type":"ticker","product_id":"ETH-USD","price":"50","volume_24h":"7","high_24h":"55",'
            '"low_24h":"45","time":"2024-01-01T00:00:01.000999Z"}')
    bare = '{"type":"ticker","product_id":"SOL-USD","price":"2","time":"2024-01-01T00:00:02Z"}'
    bad = ['{"type":"heartbeat"}', '{"type":"ticker","product_id":"A-USD","price":"1","time":"yesterday"}',
           '{"type":"ticker","product_id":"A-USD","price":"1","volume_24h":"x","time":"2024-01-01T00:00:02Z"}']
    rows = sorted(fr.coinbase_ticks(_frames(spark, "coinbase", [good, bare] + bad)).collect(), key=lambda r: r.frame_id)
    assert [(r.symbol, r.price, r.volume, r.high, r.low, r.timestamp, r.price_change) for r in rows] == [
        ("ETHUSDT", 50.0, 7.0, 55.0, 45.0, 1704067201000, 0.0),
        ("SOLUSD", 2.0, 0.0, 2.0, 2.0, 1704067202000, 0.0),
    ]


def test_kraken(spark):
    good = '[1,{"c":["100.4","1"],"v":["2","9"],"h":["101","105"],"l":["99","95"]},"ticker","XBT/USD"]'
    no_lists = '[2,{"c":["3","1"]},"ticker","SOL/USD"]'
    dashed = '[3,{"c":["4","1"]},"ticker","A-B/USD"]'
    bad = ['{"event":"heartbeat"}', '[1,{"c":["1","1"]},"ticker"]', '[1,{"v":["1","1"]},"ticker","A/USD"]',
           '[1,{"c":["x","1"]},"ticker","A/USD"]']
    rows = sorted(fr.kraken_ticks(_frames(spark, "kraken", [good, no_lists, dashed] + bad)).collect(), key=lambda r: r.frame_id)
    assert [(r.symbol, r.price, r.volume, r.high, r.low) for r in rows] == [
        ("BTCUSDT", 100.4, 9.0, 105.0, 95.0), ("SOLUSD", 3.0, 0.0, 0.0, 0.0), ("A-BUSD", 4.0, 0.0, 0.0, 0.0)]
    assert all(r.timestamp == int(T0.timestamp() * 1000) for r in rows)


def test_gecko(spark):
    good = ('[{"id":"bitcoin","symbol":"btc","name":"Bitcoin","current_price":100.0,"market_cap":2e12,'
            '"price_change_percentage_24h":null,"total_volume":3e10},{"id":"x","symbol":"x"},"junk"]')
    rows = fr.gecko_snapshots(_frames(spark, "coingecko", [good, '{"status":{"error_code":429}}'])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.id, r.symbol, r.name, r.current_price, r.market_cap, r.price_change_24h, r.volume_24h) == (
        "bitcoin", "BTC", "Bitcoin", 100.0, 2e12, None, 3e10)


def test_encoded_messages_carry_producer_fields(spark):
    good = '{"s":"BTCUSDT","c":"100.5","P":"-2.6","v":"10","h":"105","l":"95","E":1704067200000}'
    ticks = fr.binance_ticks(_frames(spark, "binance", [good]))
    msg = fr.encode_messages(ticks, fr.TICK_MESSAGE_COLUMNS).collect()[0]
    assert msg.key == "BTCUSDT" and '"producer_id"' in msg.value and '"produced_at"' in msg.value
