"""Holdings operators: stored cost, staging flags, size bands, active symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions import labels
from ..functions.exprs import dec, exact_product, false_if_null, round_half_up
from ..functions.local import literal_frame, with_one_row
from .splits import RESTATED, moved_shares, original, shares_by_day
from .transactions import counted_rows


def cost_product():
    """shares x avg_cost, exact."""
    return exact_product("shares", "avg_cost")


def cost_basis_col():
    """Stored cost basis: shares x avg_cost rounded half away from zero to cents."""
    return round_half_up(F.col("shares") * F.col("avg_cost"), 2)


def cost_basis(holdings: DataFrame) -> DataFrame:
    return holdings.select("id", cost_basis_col().alias("cost_basis"))


def position_size(holdings: DataFrame) -> DataFrame:
    return holdings.select("id", labels.position_size(cost_product()).alias("position_size_category"))


def held(holdings: DataFrame) -> DataFrame:
    """Rows with positive shares (NULL shares dropped)."""
    return holdings.where(F.col("shares") > 0)


def holding_flag_columns(settings: Settings = DEFAULT) -> dict:
    c = cost_product()
    valid = false_if_null(F.col("avg_cost") > 0)
    return {
        "is_valid_holding": valid,
        "total_cost_basis": F.when(valid, c).otherwise(dec("0")).cast("decimal(38,12)"),
        "is_large_position": false_if_null(c > dec(settings.large_position)),
    }


def holding_flags(holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    cols = holding_flag_columns(settings)
    return held(holdings).select("id", *[v.alias(k) for k, v in cols.items()])


def active_symbols(holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct symbols held with positive shares; the fallback list when none are.

    The fallback branch is gated by a one-row count, so the whole result stays
    a lazy plan: no action runs on the driver to decide which branch applies.
    """
    active = held(holdings).select("symbol").distinct()
    spark = holdings.sparkSession
    fallback = literal_frame(spark, [(s,) for s in settings.fallback_symbols], "symbol string")
    none_held = held(holdings).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
    return active.unionByName(with_one_row(fallback, none_held).select("symbol"))


def traded_shares(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Shares each account and symbol's transactions up to today add up to; a split multiplies those of the days before it."""
    rows = counted_rows(transactions, settings).withColumn("pair", F.struct("account_id", "symbol"))
    total = original(F.sum("moved").cast(RESTATED), F.first(1 / F.col("unit")))
    sums = shares_by_day(rows, moved=moved_shares()).groupBy("pair").agg(F.round(total, 8).cast("decimal(38,8)").alias("traded_shares"))
    return sums.select("pair.account_id", "pair.symbol", "traded_shares")


def reconcile_holdings(holdings: DataFrame, transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Held against traded shares of every account and symbol that has holdings or transactions."""
    missing = F.lit(None).cast("decimal(38,8)")
    pair = ["account_id", "symbol"]
    owned = held(holdings).groupBy(*pair).agg(F.sum("shares").cast("decimal(38,8)").alias("h")).withColumn("t", missing)
    traded = traded_shares(transactions, settings).select(*pair, missing.alias("h"), F.col("traded_shares").alias("t"))
    both = owned.unionByName(traded).groupBy(*pair).agg(F.max("h").alias("h"), F.max("t").alias("t"))
    h, t = F.coalesce("h", dec("0")).cast("decimal(38,8)"), F.coalesce("t", dec("0")).cast("decimal(38,8)")
    return both.select(
        *pair,
        h.alias("held_shares"),
        t.alias("traded_shares"),
        (h.cast("decimal(37,8)") - t.cast("decimal(37,8)")).alias("difference"),  # wider, it would lose a digit
        F.when(F.col("t").isNull(), "no transactions").when(F.col("h").isNull(), "not held").when(h == t, "balanced").otherwise("off").alias("status"),
    )


# Expected-result SQL (DuckDB, default settings) stating what each holdings query returns.
COST_BASIS_SQL = """
SELECT id, CAST(ROUND(shares * avg_cost, 2) AS DECIMAL(19,2)) AS cost_basis FROM raw_portfolio_holdings
"""

RECONCILE_HOLDINGS_SQL = """
WITH tx AS (SELECT DISTINCT * FROM raw_transactions WHERE transaction_date <= DATE '2025-12-31' AND shares > 0 AND price > 0),
moves AS (
  SELECT t.account_id, t.symbol, CASE WHEN t.action IN ('BUY', 'TRANSFER_IN') THEN 1 WHEN t.action IN ('SELL', 'TRANSFER_OUT') THEN -1 ELSE 0 END
         * t.shares * COALESCE((SELECT product(s.price) FROM tx s WHERE s.action = 'SPLIT' AND s.account_id = t.account_id
                                AND s.symbol = t.symbol AND s.transaction_date > t.transaction_date), 1) AS moved
  FROM tx t),
traded AS (SELECT account_id, symbol, CAST(ROUND(SUM(moved), 8) AS DECIMAL(38,8)) AS t FROM moves GROUP BY ALL),
held AS (SELECT account_id, symbol, CAST(SUM(shares) AS DECIMAL(38,8)) AS h FROM raw_portfolio_holdings WHERE shares > 0 GROUP BY ALL)
SELECT account_id, symbol, COALESCE(h, 0) AS held_shares, COALESCE(t, 0) AS traded_shares, COALESCE(h, 0) - COALESCE(t, 0) AS difference,
       CASE WHEN t IS NULL THEN 'no transactions' WHEN h IS NULL THEN 'not held' WHEN h = t THEN 'balanced' ELSE 'off' END AS status
FROM held FULL JOIN traded USING (account_id, symbol)
"""

HOLDING_FLAGS_SQL = """
SELECT id,
       COALESCE(avg_cost > 0, false) AS is_valid_holding,
       CAST(CASE WHEN COALESCE(avg_cost > 0, false) THEN shares * avg_cost ELSE 0 END AS DECIMAL(38,12)) AS total_cost_basis,
       COALESCE(shares * avg_cost > 1000000, false) AS is_large_position
FROM raw_portfolio_holdings WHERE shares > 0
"""

POSITION_SIZE_SQL = """
SELECT id,
       CASE WHEN shares * avg_cost < 1000 THEN 'Small'
            WHEN shares * avg_cost < 10000 THEN 'Medium'
            WHEN shares * avg_cost < 100000 THEN 'Large'
            ELSE 'Very Large' END AS position_size_category
FROM raw_portfolio_holdings
"""

ACTIVE_SYMBOLS_SQL = """
SELECT DISTINCT symbol FROM raw_portfolio_holdings WHERE shares > 0
"""
