"""Fixed names and thresholds of the market feed.

These values are part of the feed's and the tables' format, so they must
stay exactly as written here.
"""

# How topic names of the captured feed end; what stands before differs between deployments.
PRICE_TOPIC = "-prices"
MARKET_TOPIC = "-market-data"
INDICATOR_TOPIC = "technical-indicators"
ANOMALY_TOPIC = "market-anomalies"

# Table names reported by the serving-table statistics; the price table is named after its topic.
SERVING_INDICATOR_TABLE = "technical_indicators"
SERVING_ANOMALY_TABLE = "market_anomalies"

# Source labels written by each feed normalizer.
BINANCE_SOURCE = "binance_websocket"
COINBASE_SOURCE = "coinbase_websocket"
KRAKEN_SOURCE = "kraken_websocket"
GECKO_SOURCE = "coingecko_api"
UNKNOWN_SOURCE = "unknown"
PRODUCER_ID = "tickyard-frame-normalizer"

# Venue pair name -> canonical symbol for the two venues with their own naming.
COINBASE_PAIRS = {
    "BTC-USD": "BTCUSDT",
    "ETH-USD": "ETHUSDT",
    "DOGE-USD": "DOGEUSDT",
    "XRP-USD": "XRPUSDT",
}
KRAKEN_PAIRS = {
    "XBT/USD": "BTCUSDT",
    "ETH/USD": "ETHUSDT",
    "DOGE/USD": "DOGEUSDT",
    "XRP/USD": "XRPUSDT",
}

# Symbols the producers subscribe to by default.
DEFAULT_SYMBOLS = ("BTCUSDT", "ETHUSDT", "DOGEUSDT", "BNBUSDT", "XRPUSDT")

# Alert thresholds: |24 h change| in percent, and the volume-spike factor.
VOLATILITY_THRESHOLD = 2.5
PRICE_MOVEMENT_THRESHOLD = 1.5
VOLUME_SPIKE_FACTOR = 1.2

# Alert type names.
VOLUME_SPIKE = "VOLUME_SPIKE"
VOLATILITY_SPIKE = "VOLATILITY_SPIKE"
PRICE_MOVEMENT = "PRICE_MOVEMENT"

# Indicator parameters: look-back period, MACD fast and slow spans, band width.
INDICATOR_PERIOD = 14
MACD_FAST = 12
MACD_SLOW = 26
BOLLINGER_WIDTH = 2.0

# Window sizes of the streaming branches and their watermark delay.
INDICATOR_WINDOW = "20 seconds"
VOLUME_WINDOW = "30 seconds"
WATERMARK_DELAY = "500 milliseconds"

# Candle periods (minutes) the analytics endpoint accepts.
BAR_PERIODS = (1, 5, 15, 30, 60, 240, 1440)

# Allowed severities of the serving anomaly table.
SEVERITIES = ("low", "medium", "high", "critical")

# Longest symbol the serving tables accept.
MAX_SYMBOL_LENGTH = 20

# Default confidence values of derived rows.
SNAPSHOT_TREND_CONFIDENCE = 0.8
ALERT_TREND_CONFIDENCE = 0.7
ANOMALY_CONFIDENCE = 0.8

# Default "now" of the lookup queries: the end of the captured week.
DEFAULT_AS_OF = "2025-06-09 00:00:00"

# Columns identifying one broker message.
MESSAGE_KEY_COLUMNS = ["topic", "kafka_partition", "kafka_offset"]
