"""Indicator formulas as Spark array expressions over one window's sorted positive prices.

``p`` is an array of doubles in time order (``p[1]`` first). All
expressions are built-in higher-order functions, evaluated in the JVM.
Period k = min(14, n); EMA is seeded with the first price and folded over
every later price with alpha = 2 / (k + 1); RSI uses the plain mean gain and
loss of the first 14 deltas (50 when n <= 14, 100 when there is no loss);
MACD is EMA(2/13) - EMA(2/27) over all prices, 0 when n < 26; Bollinger
bands are the last-k mean plus and minus 2 population deviations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickyard.constants import BOLLINGER_WIDTH, INDICATOR_PERIOD, MACD_FAST, MACD_SLOW


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def period(n: Column) -> Column:
    return F.least(F.lit(INDICATOR_PERIOD), n)


def last_k(p: Column, n: Column) -> Column:
    k = period(n)
    return F.slice(p, n - k + 1, k)


def sma(p: Column, n: Column) -> Column:
    return _sum(last_k(p, n)) / period(n)


def ema_fold(p: Column, n: Column, alpha: Column) -> Column:
    """e = p[1], then e = x * alpha + e * (1 - alpha) for each later price."""
    return F.aggregate(F.slice(p, 2, F.greatest(n - 1, F.lit(0))), F.element_at(p, 1),
                       lambda e, x: x * alpha + e * (F.lit(1.0) - alpha))


def ema_alpha(n: Column) -> Column:
    return F.lit(2.0) / (period(n) + 1)


def rsi_from_head(head: Column, n: Column) -> Column:
    """RSI from the first 15 prices of the window (``head``)."""
    deltas = F.zip_with(F.slice(head, 2, INDICATOR_PERIOD), F.slice(head, 1, INDICATOR_PERIOD), lambda a, b: a - b)
    gain = F.aggregate(deltas, F.lit(0.0), lambda acc, d: acc + F.greatest(d, F.lit(0.0))) / INDICATOR_PERIOD
    loss = F.aggregate(deltas, F.lit(0.0), lambda acc, d: acc + F.greatest(-d, F.lit(0.0))) / INDICATOR_PERIOD
    return (F.when(n <= INDICATOR_PERIOD, F.lit(50.0))
            .when(loss == 0, F.lit(100.0))
            .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss)))


def bollinger(tail: Column, k: Column) -> tuple[Column, Column]:
    """Upper and lower bands from the last k prices (``tail``)."""
    mean = _sum(tail) / k
    var = F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / k
    width = F.lit(BOLLINGER_WIDTH) * F.sqrt(var)
    return mean + width, mean - width


def indicators_from_prices(p: Column) -> dict[str, Column]:
    """All indicators from the complete sorted price array of a window."""
    n = F.size(p)
    upper, lower = bollinger(last_k(p, n), period(n))
    macd = F.when(n < MACD_SLOW, F.lit(0.0)).otherwise(
        ema_fold(p, n, F.lit(2.0 / (MACD_FAST + 1))) - ema_fold(p, n, F.lit(2.0 / (MACD_SLOW + 1))))
    return {
        "sma": sma(p, n),
        "ema": ema_fold(p, n, ema_alpha(n)),
        "rsi": rsi_from_head(F.slice(p, 1, INDICATOR_PERIOD + 1), n),
        "macd": macd,
        "bollinger_upper": upper,
        "bollinger_lower": lower,
        "current_price": F.element_at(p, -1),
        "price_count": n.cast("long"),
    }
