"""Periods in which a held symbol has no price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import utc_date
from ..functions.local import with_one_row
from .holdings import ACTIVE_SYMBOLS_SQL, active_symbols
from .prices import DAILY_CLOSES_SQL, observable, valid_prices


def missing_price_days(market: DataFrame, holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """First and last trading day and length of each run of trading days on which a held symbol has no valid price.

    Trading days are the weekdays on which any symbol has one. There are at
    most as many as the lookback has weekdays, so they are one sorted array
    that every task gets; a symbol's gaps are the jumps between its places in
    it, and no missing day is ever made into a row of its own.
    """
    day = utc_date("timestamp")
    priced = valid_prices(observable(market, settings), settings).where(F.weekday(day) < 5).select("symbol", day.alias("day")).distinct()
    calendar = priced.agg(F.array_sort(F.collect_set("day")).alias("days"))
    held = active_symbols(holdings, settings)
    places = with_one_row(priced.join(held, "symbol"), calendar).select("symbol", "days", F.array_position("days", F.col("day")).cast("int").alias("place"))
    both = places.union(with_one_row(held, calendar).select("symbol", "days", F.lit(0)))
    following = F.lead("place").over(Window.partitionBy("symbol").orderBy("place"))
    gaps = both.withColumn("following", F.coalesce(following, F.size("days") + 1)).where("following - place > 1")
    return gaps.select(
        "symbol",
        F.element_at("days", F.col("place") + 1).alias("first_day"),
        F.element_at("days", F.col("following") - 1).alias("last_day"),
        (F.col("following") - F.col("place") - 1).cast("long").alias("missing_days"),
    )


# Expected-result SQL (DuckDB, default settings) of the missing price days.
MISSING_PRICE_DAYS_SQL = """
WITH closes AS (SELECT symbol, trade_date FROM (""" + DAILY_CLOSES_SQL + """) WHERE isodow(trade_date) <= 5),
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM (SELECT DISTINCT trade_date FROM closes)),
missing AS (SELECT h.symbol, d.trade_date, d.n - row_number() OVER (PARTITION BY h.symbol ORDER BY d.n) AS run
            FROM (""" + ACTIVE_SYMBOLS_SQL + """) h CROSS JOIN days d ANTI JOIN closes c ON c.symbol = h.symbol AND c.trade_date = d.trade_date)
SELECT symbol, MIN(trade_date) AS first_day, MAX(trade_date) AS last_day, COUNT(*) AS missing_days FROM missing GROUP BY symbol, run
"""
