"""Transaction operators: stored totals, signed flows, staging flags, summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CORE_ACTIONS, DEFAULT, Settings
from ..functions.exprs import date_lit, dec, exact_product, false_if_null, round_half_up

KEY_COLUMNS = ("transaction_id", "account_id", "transaction_date", "symbol", "action")


def gross():
    return exact_product("shares", "price", 32, 12)


def total_amount_col():
    """gross + fees for money in, gross - fees for money out, else gross; to cents."""
    g = gross()
    amount = (
        F.when(F.col("action").isin("BUY", "TRANSFER_IN"), g + F.col("fees"))
        .when(F.col("action").isin("SELL", "TRANSFER_OUT"), g - F.col("fees"))
        .otherwise(g)
    )
    return round_half_up(amount, 2)


def total_amount(transactions: DataFrame) -> DataFrame:
    return transactions.select(*KEY_COLUMNS, "shares", "price", "fees", total_amount_col().alias("total_amount"))


def net_flow_columns() -> dict:
    fees = F.coalesce(F.col("fees"), dec("0"))
    g = gross()
    action = F.col("action")
    return {
        "net_amount": F.when(action == "BUY", g + fees)
        .when(action == "SELL", g - fees)
        .otherwise(dec("0"))
        .cast("decimal(38,12)"),
        "net_shares": F.when(action == "BUY", F.col("shares"))
        .when(action == "SELL", -F.col("shares"))
        .otherwise(dec("0"))
        .cast("decimal(18,8)"),
    }


def net_flows(transactions: DataFrame) -> DataFrame:
    cols = net_flow_columns()
    return transactions.select(*KEY_COLUMNS, *[v.alias(k) for k, v in cols.items()])


def counted_rows(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows that move shares: dated up to today, with positive shares and price; exact repeats count once."""
    rows = transactions.where((F.col("transaction_date") <= date_lit(settings.today)) & (F.col("shares") > 0) & (F.col("price") > 0))
    return rows.withColumn("notes", F.sha2("notes", 256)).distinct()  # long notes are compared by digest


def staged_rows(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows dated on or after the first staged date with a core action."""
    return transactions.where(
        (F.col("transaction_date") >= date_lit(settings.min_transaction_date)) & F.col("action").isin(*CORE_ACTIONS)
    )


def flag_columns(settings: Settings = DEFAULT) -> dict:
    return {
        "is_valid_action": false_if_null(F.col("action").isin(*CORE_ACTIONS)),
        "is_valid_date": false_if_null(F.col("transaction_date") <= date_lit(settings.today)),
        "is_valid_amounts": false_if_null((F.col("shares") > 0) & (F.col("price") > 0)),
    }


def transaction_flags(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    cols = flag_columns(settings)
    return staged_rows(transactions, settings).select(*KEY_COLUMNS, *[v.alias(k) for k, v in cols.items()])


def recent(transactions: DataFrame, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Rows dated on or after today - days (no upper bound)."""
    since = settings.today - dt.timedelta(days=settings.recent_days if days is None else days)
    return transactions.where(F.col("transaction_date") >= date_lit(since))


def transaction_summary(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per (symbol, action) over the raw rows of the last 30 days, newest first."""
    return (
        recent(transactions, settings)
        .groupBy("symbol", "action")
        .agg(
            F.sum("shares").cast("decimal(28,8)").alias("total_shares"),
            (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.max("transaction_date").alias("last_transaction"),
        )
        .orderBy(F.col("last_transaction").desc(), "symbol", "action")
    )


# Expected-result SQL (DuckDB, default settings) stating what each transaction query returns.
TOTAL_AMOUNT_SQL = """
SELECT transaction_id, account_id, transaction_date, symbol, action, shares, price, fees,
       CAST(ROUND(CASE WHEN action IN ('BUY', 'TRANSFER_IN') THEN shares * price + fees
                       WHEN action IN ('SELL', 'TRANSFER_OUT') THEN shares * price - fees
                       ELSE shares * price END, 2) AS DECIMAL(19,2)) AS total_amount
FROM raw_transactions
"""

NET_FLOWS_SQL = """
SELECT transaction_id, account_id, transaction_date, symbol, action,
       CAST(CASE WHEN action = 'BUY' THEN shares * price + COALESCE(fees, 0)
                 WHEN action = 'SELL' THEN shares * price - COALESCE(fees, 0)
                 ELSE 0 END AS DECIMAL(38,12)) AS net_amount,
       CAST(CASE WHEN action = 'BUY' THEN shares WHEN action = 'SELL' THEN -shares ELSE 0 END AS DECIMAL(18,8)) AS net_shares
FROM raw_transactions
"""

TRANSACTION_FLAGS_SQL = """
SELECT transaction_id, account_id, transaction_date, symbol, action,
       true AS is_valid_action,
       COALESCE(transaction_date <= DATE '2025-12-31', false) AS is_valid_date,
       COALESCE(shares > 0 AND price > 0, false) AS is_valid_amounts
FROM raw_transactions
WHERE transaction_date >= DATE '2020-01-01' AND action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')
"""

TRANSACTION_SUMMARY_SQL = """
SELECT symbol, action, CAST(SUM(shares) AS DECIMAL(28,8)) AS total_shares,
       CAST(AVG(price) AS DOUBLE) AS avg_price, COUNT(*) AS transaction_count,
       MAX(transaction_date) AS last_transaction
FROM raw_transactions WHERE transaction_date >= DATE '2025-12-01'
GROUP BY symbol, action
"""
