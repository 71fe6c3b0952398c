"""Shares across splits: rows of different days restated in one unit, and the shares held on any day.

A row's shares times all later split ratios are in today's units, so shares of
different days can be added. Rows are added up by day first. A window over one
account and symbol then has at most one entry a day, however many transactions
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import dec

RESTATED = "decimal(38,18)"
# Where splits multiply a pair's shares by more than this, its unit grows in step, so that no restated sum outgrows its type.
LARGEST_FACTOR = 1e6


def restated(shares: Column, factor: Column) -> Column:
    """``shares`` times ``factor``: exact if ten decimal places hold the factor, else as exact as a double."""
    short = factor.try_cast("decimal(19,10)")
    exact = F.when(factor == 1, shares.try_cast(RESTATED)).when(short.cast("double") == factor, (shares.try_cast("decimal(18,8)") * short).try_cast(RESTATED))
    return F.coalesce(exact, (shares.cast("double") * factor).try_cast(RESTATED))


def original(shares: Column, factor: Column) -> Column:
    """The shares that :func:`restated` turned into ``shares``."""
    short = factor.try_cast("decimal(19,10)")
    exact = F.when(factor == 1, shares.try_cast(RESTATED)).when(short.cast("double") == factor, F.try_divide(shares.try_cast("decimal(30,18)"), short).try_cast(RESTATED))
    return F.coalesce(exact, F.try_divide(shares.cast("double"), factor).try_cast(RESTATED))


def moved_shares() -> Column:
    """Shares that a transaction adds to what the account holds."""
    action = F.col("action")
    return F.when(action.isin("BUY", "TRANSFER_IN"), F.col("shares")).when(action.isin("SELL", "TRANSFER_OUT"), -F.col("shares")).otherwise(dec("0"))


def shares_by_day(rows: DataFrame, **sums: Column) -> DataFrame:
    """One row per ``pair`` and ``transaction_date`` with the given sums of shares, restated.

    ``ratio`` is the day's split ratio and ``factor`` the product of those of
    later days, both 1 without a split. ``factor`` and the sums are in the
    pair's ``unit``, which is 1 unless splits multiplied its shares beyond
    ``LARGEST_FACTOR``.
    """
    pair = Window.partitionBy("pair")
    later = pair.orderBy(F.col("transaction_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ratio = F.product(F.when(F.col("action") == "SPLIT", F.col("price").cast("double")))
    return (
        rows.groupBy("pair", "transaction_date")
        .agg(F.coalesce(ratio, F.lit(1.0)).alias("ratio"), *[F.coalesce(F.sum(c), dec("0")).cast("decimal(28,8)").alias(name) for name, c in sums.items()])
        .withColumn("factor", F.coalesce(F.product("ratio").over(later), F.lit(1.0)))
        .withColumn("unit", F.greatest(F.lit(1.0), F.max("factor").over(pair) / LARGEST_FACTOR))
        .withColumn("factor", F.col("factor") / F.col("unit"))
        .withColumns({name: restated(F.col(name), F.col("factor")) for name in sums})
    )


def share_periods(held: DataFrame, rows: DataFrame) -> DataFrame:
    """Shares at the end of every day: ``pair``, ``valid_from``, ``valid_to`` and ``shares``.

    ``held`` has today's shares; at an earlier day's end all later transactions
    in ``rows`` are undone. A period lasts from one transaction day to the day
    before the next; the first has no ``valid_from``, the last no ``valid_to``.
    """
    pair = F.struct("account_id", "symbol").alias("pair")
    owned = held.groupBy(pair).agg(F.sum("shares").alias("held"))
    days = shares_by_day(rows.withColumn("pair", pair), moved=moved_shares())
    newest = Window.partitionBy("pair").orderBy(F.col("transaction_date").desc())
    unit, factor, day = F.coalesce("unit", F.lit(1.0)), F.coalesce("factor", F.lit(1.0)), F.col("transaction_date")
    undone = F.coalesce(F.sum("moved").over(newest.rowsBetween(Window.unboundedPreceding, 0)), dec("0")).cast(RESTATED)
    both = days.join(owned, "pair", "full").select(
        "pair",
        day,
        restated(F.coalesce("held", dec("0")).cast("decimal(28,8)"), 1 / unit).alias("now"),
        undone.alias("undone"),
        F.coalesce("moved", dec("0")).cast(RESTATED).alias("moved"),
        factor.alias("factor"),
        F.coalesce("ratio", F.lit(1.0)).alias("ratio"),
        F.date_sub(F.lag("transaction_date").over(newest), 1).alias("until"),
        F.lead("transaction_date").over(newest).isNull().alias("first"),
    )

    def period(start: Column, end: Column, shares: Column) -> Column:
        return F.struct(start.alias("valid_from"), end.alias("valid_to"), F.round(shares, 8).cast("decimal(38,8)").alias("shares"))

    after = original((F.col("now") - (F.col("undone") - F.col("moved")).cast(RESTATED)).cast(RESTATED), F.col("factor"))
    before = original((F.col("now") - F.col("undone")).cast(RESTATED), F.col("factor") * F.col("ratio"))
    nothing = F.lit(None).cast("date")
    periods = F.when(day.isNull(), F.array(period(nothing, nothing, F.col("now")))).when(
        F.col("first"), F.array(period(nothing, F.date_sub(day, 1), before), period(day, F.col("until"), after))
    ).otherwise(F.array(period(day, F.col("until"), after)))
    return both.select("pair", F.inline(periods))


def holdings_history(held: DataFrame, rows: DataFrame) -> DataFrame:
    """The periods of :func:`share_periods` with shares other than 0, joined where the shares do not change."""
    days = Window.partitionBy("pair").orderBy(F.col("valid_from").asc_nulls_first())
    changes = share_periods(held, rows).withColumn("changed", ~F.col("shares").eqNullSafe(F.lag("shares").over(days))).where("changed")
    periods = changes.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(days), 1))
    return periods.where("shares != 0").select("pair.account_id", "pair.symbol", "valid_from", "valid_to", "shares")


# Expected-result SQL (DuckDB, default settings) of the holdings history.
HOLDINGS_HISTORY_SQL = """
WITH tx AS (SELECT DISTINCT * FROM raw_transactions WHERE transaction_date <= DATE '2025-12-31' AND shares > 0 AND price > 0),
splits AS (SELECT account_id, symbol, transaction_date AS d, price FROM tx WHERE action = 'SPLIT'),
moves AS (
  SELECT account_id, symbol, transaction_date AS at,
         CASE WHEN action IN ('BUY', 'TRANSFER_IN') THEN shares WHEN action IN ('SELL', 'TRANSFER_OUT') THEN -shares ELSE 0 END
         * CAST(COALESCE((SELECT product(price) FROM splits s WHERE s.account_id = t.account_id AND s.symbol = t.symbol AND s.d > t.transaction_date), 1)
                AS DECIMAL(12,6)) AS moved FROM tx t),
held AS (SELECT account_id, symbol, SUM(shares) AS h FROM raw_portfolio_holdings WHERE shares > 0 GROUP BY ALL),
ends AS (SELECT DISTINCT account_id, symbol, transaction_date AS d FROM tx
         UNION SELECT account_id, symbol, DATE '1900-01-01' FROM tx UNION SELECT account_id, symbol, DATE '1900-01-01' FROM held),
undone AS (SELECT e.account_id, e.symbol, e.d, COALESCE(ANY_VALUE(h.h), 0) - COALESCE(SUM(m.moved) FILTER (m.at > e.d), 0) AS left_over
           FROM ends e LEFT JOIN held h USING (account_id, symbol) LEFT JOIN moves m ON m.account_id = e.account_id AND m.symbol = e.symbol GROUP BY ALL),
shares AS (SELECT u.account_id, u.symbol, u.d, ROUND(CAST(u.left_over AS DOUBLE)
           / COALESCE((SELECT product(price) FROM splits s WHERE s.account_id = u.account_id AND s.symbol = u.symbol AND s.d > u.d), 1), 8) AS n FROM undone u),
changes AS (SELECT * FROM (SELECT *, lag(n) OVER (PARTITION BY account_id, symbol ORDER BY d) AS was FROM shares) WHERE n IS DISTINCT FROM was),
periods AS (SELECT *, lead(d) OVER (PARTITION BY account_id, symbol ORDER BY d) - 1 AS valid_to FROM changes)
SELECT account_id, symbol, NULLIF(d, DATE '1900-01-01') AS valid_from, CAST(valid_to AS DATE) AS valid_to, CAST(n AS DECIMAL(38,8)) AS shares
FROM periods WHERE n <> 0
"""
