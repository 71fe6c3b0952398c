"""Trades compared with the market: the last close before a trade's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import exact_product
from .prices import DAILY_CLOSES_SQL


def close_before(days: DataFrame, closes: DataFrame) -> DataFrame:
    """Each distinct ``symbol`` and ``transaction_date`` of ``days`` with the symbol's latest close before that date.

    Looked up once per symbol and day, not per row: the window over a symbol
    has at most two entries a calendar day however often it is traded.
    """
    market = F.struct(F.col("close").alias("market_price"), F.col("trade_date").alias("market_date"))
    marks = closes.select("symbol", F.col("trade_date").alias("transaction_date"), market.alias("market"), F.lit(False).alias("asked"))
    asked = days.select("symbol", "transaction_date").distinct().select("*", F.lit(None).cast(marks.schema["market"].dataType).alias("market"), F.lit(True).alias("asked"))
    earlier = Window.partitionBy("symbol").orderBy(F.unix_date("transaction_date")).rangeBetween(Window.unboundedPreceding, -1)
    return marks.union(asked).withColumn("market", F.last("market", ignorenulls=True).over(earlier)).where("asked").select("symbol", "transaction_date", "market.*")


def trades_against_market(transactions: DataFrame, closes: DataFrame) -> DataFrame:
    """Every purchase and sale with the market price before its day, the deviation from it and what that cost the account."""
    trades = transactions.where(F.col("action").isin("BUY", "SELL"))
    over = (F.col("price") - F.col("market_price")).try_cast("decimal(19,4)")
    cost = exact_product("shares", over).cast("double")
    return trades.join(close_before(trades, closes), ["symbol", "transaction_date"], "left").select(
        "transaction_id", "account_id", "transaction_date", "symbol", "action", "shares", "price", "market_price", "market_date",
        (over.cast("double") / F.col("market_price").cast("double") * 100).alias("deviation_percent"),
        F.when(F.col("action") == "BUY", cost).otherwise(-cost).alias("excess_cost"),
    )


# Expected-result SQL (DuckDB, default settings) of the trades against the market.
TRADES_AGAINST_MARKET_SQL = """
SELECT t.transaction_id, t.account_id, t.transaction_date, t.symbol, t.action, t.shares, t.price, c.close AS market_price, c.trade_date AS market_date,
       CAST(t.price - c.close AS DOUBLE) / CAST(c.close AS DOUBLE) * 100 AS deviation_percent,
       CAST(t.shares AS DOUBLE) * CAST(CASE t.action WHEN 'BUY' THEN t.price - c.close ELSE c.close - t.price END AS DOUBLE) AS excess_cost
FROM (SELECT * FROM raw_transactions WHERE action IN ('BUY', 'SELL')) t
ASOF LEFT JOIN (""" + DAILY_CLOSES_SQL + """) c ON c.symbol = t.symbol AND c.trade_date < t.transaction_date
"""
