"""tickyard: market tick analytics on Spark.

Normalizes exchange feeds into one tick schema, computes windowed technical
indicators and alerts, loads serving and analytical tables, and answers the
latest-price, history, candle, volatility and market-summary queries, with the
same DataFrame code for batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
