"""Alerts for symbols that stop delivering prices.

The state of a symbol is a short list of stretches of time without a long
silence. A price, however late, extends a stretch, joins two or begins one, so
the stretches do not depend on the order of arrival and no single prices need
to be kept.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import MICROS_PER_DAY, ts_lit
from ..session import work_dir
from .prices import file_stream, latest_state

STATE = "symbol string, first timestamp, last timestamp"
MONDAY = 4 * MICROS_PER_DAY  # 1970-01-05


def weekday_micros(at: Column) -> Column:
    """Microseconds of weekday time up to ``at``; Saturdays and Sundays (UTC) take none."""
    since = F.unix_micros(at) - MONDAY
    week = F.floor(since / F.lit(7 * MICROS_PER_DAY))
    return week * 5 * MICROS_PER_DAY + F.least(since - week * 7 * MICROS_PER_DAY, F.lit(5 * MICROS_PER_DAY))


def first_moment(weekday: Column) -> Column:
    """The first moment at which so much weekday time has passed; the end of a week is its Friday's end."""
    week = F.ceil(weekday / F.lit(5 * MICROS_PER_DAY)) - 1
    return F.timestamp_micros((MONDAY + week * 7 * MICROS_PER_DAY + weekday - week * 5 * MICROS_PER_DAY).cast("long"))


def update_stretches(prices: DataFrame, previous: DataFrame | None, silent_hours: float, settings: Settings) -> DataFrame:
    """Stretches of all prices so far: those of ``previous`` and of new ``prices``, joined where no silence lies between.

    Prices are first reduced to one stretch per symbol and period of
    ``silent_hours``, so a symbol's window has as many entries as periods,
    however many prices it delivers.
    """
    silent = int(silent_hours * 3_600_000_000)
    new = (
        prices.where(F.col("timestamp") <= ts_lit(settings.as_of))
        .groupBy("symbol", F.floor(F.unix_micros("timestamp") / F.lit(silent)))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .select("symbol", "first", "last")
    )
    both = new if previous is None else new.unionByName(previous)
    order = Window.partitionBy("symbol").orderBy("first", "last")
    until = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(weekday_micros(F.col("first")) - weekday_micros(until) > silent, F.lit(True)).cast("int")
    numbered = both.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(order))
    return numbered.groupBy("symbol", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch")


def silence_alerts(stretches: DataFrame, silent_hours: float, settings: Settings = DEFAULT) -> DataFrame:
    """One row per silence: between two stretches of a symbol, or since its last one."""
    silent = int(silent_hours * 3_600_000_000)
    resumed = F.lead("first").over(Window.partitionBy("symbol").orderBy("first"))
    ends = stretches.withColumn("resumed_at", resumed).withColumn("passed", weekday_micros(F.col("last")))
    still = F.col("resumed_at").isNotNull() | (weekday_micros(ts_lit(settings.as_of)) - F.col("passed") > silent)
    return ends.where(still).select("symbol", F.col("last").alias("last_price_at"), first_moment(F.col("passed") + silent).alias("alert_at"), "resumed_at")


def run_silence_alerts(spark: SparkSession, source: DataFrame, root: str, silent_hours: float = 24, settings: Settings = DEFAULT) -> DataFrame:
    """Process everything available on ``source`` (resuming from ``root``) and return the alerts that stand.

    Each batch writes the next version of the stretches, and to ``root/notices``
    the alerts it ``raised`` and those it ``withdrew``: silences filled by late
    prices. A replayed batch writes both again from the version before it, so
    every alert is raised once.
    """
    state = os.path.join(root, "state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, previous = latest_state(spark, state, before=batch_id)
        path = os.path.join(state, f"v={batch_id}")
        update_stretches(batch, previous, silent_hours, settings).write.mode("overwrite").parquet(path)
        columns = ["symbol", "last_price_at", "alert_at"]
        new = silence_alerts(spark.read.schema(STATE).parquet(path), silent_hours, settings).select(columns)
        old = new.limit(0) if previous is None else silence_alerts(previous, silent_hours, settings).select(columns)
        notices = new.exceptAll(old).withColumn("notice", F.lit("raised")).union(old.exceptAll(new).withColumn("notice", F.lit("withdrawn")))
        notices.write.mode("overwrite").parquet(os.path.join(root, "notices", f"batch={batch_id}"))

    query = source.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    _, stretches = latest_state(spark, state)
    return silence_alerts(spark.createDataFrame([], STATE) if stretches is None else stretches, silent_hours, settings)


def stream_silence_alerts_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, silent_hours: float = 24, root: str | None = None) -> DataFrame:
    """One alert per silence of a symbol while price files arrive; weekends do not count."""
    return run_silence_alerts(spark, file_stream(spark, folder, "raw_market_data"), root or work_dir(spark, "silence_alerts"), silent_hours, settings)


# Expected-result SQL (DuckDB, default settings) once every price has arrived; hours are counted one by one as weekday time.
STREAM_SILENCE_ALERTS_SQL = """
WITH seen AS (SELECT DISTINCT symbol, timezone('UTC', "timestamp") AS t FROM raw_market_data WHERE "timestamp" <= TIMESTAMPTZ '2025-12-31 23:00:00+00'),
pairs AS (SELECT symbol, t, lead(t) OVER (PARTITION BY symbol ORDER BY t) AS next_t FROM seen),
timed AS (SELECT *, datediff('week', DATE '1970-01-05', t) AS w, datediff('week', DATE '1970-01-05', COALESCE(next_t, TIMESTAMP '2025-12-31 23:00:00')) AS w2 FROM pairs),
passed AS (SELECT *, w * 432000000000 + least(epoch_us(t) - 345600000000 - w * 604800000000, 432000000000) AS a,
           w2 * 432000000000 + least(epoch_us(COALESCE(next_t, TIMESTAMP '2025-12-31 23:00:00')) - 345600000000 - w2 * 604800000000, 432000000000) AS b FROM timed)
SELECT symbol, t AS last_price_at,
       CASE WHEN isodow(t) >= 6 THEN date_trunc('week', t) + INTERVAL 8 DAY WHEN isodow(t) = 5 AND t > date_trunc('day', t) THEN t + INTERVAL 3 DAY ELSE t + INTERVAL 1 DAY END AS alert_at,
       next_t AS resumed_at
FROM passed WHERE b - a > 86400000000
"""
