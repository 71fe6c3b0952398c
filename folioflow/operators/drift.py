"""Drift of daily price changes: each month's distribution against that of all earlier months.

Every day's returns are kept as one quantile sketch of a few kilobytes.
Sketches merge, so later comparisons read them and no old prices.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, UTC, Settings
from ..functions.exprs import date_lit, ts_lit
from ..storage import current_table, replace_table
from .prices import DAILY_CLOSES_SQL, daily_closes

SKETCH_SIZE = 4096  # entries; ranks are then off by about 0.001
STEPS = 1000  # quantiles that stand for each distribution when two are compared


def keep_daily_summaries(market: DataFrame, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Number and sketch of the returns of every day up to today, in the table ``root/days``.

    Days before the newest stored one are final and are not read again. The
    table ``root/closes`` keeps the last close that each symbol had before
    that day, from which its next return starts.
    """
    spark = market.sparkSession
    days, closes = current_table(spark, os.path.join(root, "days")), current_table(spark, os.path.join(root, "closes"))
    newest = days.agg(F.max("trade_date")).first()[0] if days is not None else None
    if newest is not None:
        carried = closes.select(
            F.lit("").alias("id"), "symbol", F.col("close").alias("price"), F.timestamp_seconds(F.unix_date("trade_date").cast("long") * 86400).alias("timestamp"), ts_lit(settings.as_of).alias("created_at")
        )
        market = market.where(F.col("timestamp") >= ts_lit(dt.datetime.combine(newest, dt.time(), UTC))).select(carried.columns).union(carried)
    new = daily_closes(market, settings)
    summaries = new.where("daily_return is not null").groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("returns"), F.kll_sketch_agg_double("daily_return", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    if newest is not None:
        summaries = days.where(F.col("trade_date") < date_lit(newest)).unionByName(summaries.where(F.col("trade_date") >= date_lit(newest)))
    kept = replace_table(summaries, os.path.join(root, "days"))
    last = kept.agg(F.max("trade_date")).first()[0]
    if last is not None:
        before = new.where(F.col("trade_date") < date_lit(last)).groupBy("symbol").agg(F.max(F.struct("trade_date", "close")).alias("last"))
        replace_table(before.select("symbol", "last.*"), os.path.join(root, "closes"))
    return kept


def price_change_drift(summaries: DataFrame) -> DataFrame:
    """Largest difference between the share of a month's returns up to any value and that of all earlier ones.

    Each distribution stands as ``STEPS`` quantiles of equal weight, and their
    shares are summed up over the sorted values of both. Joins see one row a
    month, windows that many quantiles.
    """
    months = summaries.groupBy(F.trunc("trade_date", "month").alias("month")).agg(F.sum("returns").alias("returns"), F.kll_merge_agg_double("sketch").alias("sketch"))
    pairs = months.alias("own").join(F.broadcast(months.alias("old")), F.col("old.month") < F.col("own.month"))
    both = pairs.groupBy("own.month", "own.returns", "own.sketch").agg(F.sum("old.returns").alias("earlier_returns"), F.kll_merge_agg_double("old.sketch").alias("earlier"))
    steps = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    kept = ["month", "returns", "earlier_returns"]
    points = both.select(*kept, F.explode(F.kll_sketch_get_quantile_double("sketch", steps)).alias("at"), F.lit(1).alias("step")).union(
        both.select(*kept, F.explode(F.kll_sketch_get_quantile_double("earlier", steps)), F.lit(-1))
    )
    ahead = F.sum("step").over(Window.partitionBy("month").orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    return points.withColumn("ahead", F.abs(ahead)).groupBy(*kept).agg((F.max("ahead") / F.lit(float(STEPS))).alias("drift"))


# Expected-result SQL (DuckDB, default settings) of the exact drift.
PRICE_CHANGE_DRIFT_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, daily_return AS x FROM (""" + DAILY_CLOSES_SQL + """) WHERE daily_return IS NOT NULL),
months AS (SELECT month, COUNT(*) AS n FROM r GROUP BY month),
pooled AS (SELECT m.month, r.x, CAST(r.month = m.month AS INTEGER) AS own FROM months m JOIN r ON r.month <= m.month),
steps AS (SELECT month, x, SUM(own) AS own, SUM(1 - own) AS old FROM pooled GROUP BY ALL),
shares AS (SELECT month, SUM(own) OVER w AS own, SUM(old) OVER w AS old, SUM(own) OVER (PARTITION BY month) AS n, SUM(old) OVER (PARTITION BY month) AS before
           FROM steps WINDOW w AS (PARTITION BY month ORDER BY x))
SELECT month, CAST(ANY_VALUE(n) AS BIGINT) AS returns, CAST(ANY_VALUE(before) AS BIGINT) AS earlier_returns, MAX(ABS(own / n - old / before)) AS drift
FROM shares WHERE before > 0 GROUP BY month
"""
