"""Rank and previous value over the full ordered history of each group.

A plain ``Window.partitionBy(group)`` sends every row of a group to one task;
with one symbol holding a large share of all prices that task becomes the
whole job. Here each group's history is cut into days, and a day with very
many rows into minutes. Each slice is numbered on its own; a small table of
per-slice row counts turns local numbers into global ones and carries the
first value of the following slice across the boundary. Slices are a function
of the data, so a recomputed task after a lost executor gets the same slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..storage import materialize

MAX_DAY_ROWS = 100_000  # rows of one group and day that one task numbers
_DAY = 24 * 60


def rank_with_next(
    df: DataFrame,
    group: str,
    keys: list[str],
    value: str,
    rank_col: str = "rn",
    next_col: str = "next_value",
    max_day_rows: int = MAX_DAY_ROWS,
) -> DataFrame:
    """Add ``rank_col`` (1-based position within ``group``, newest first) and
    ``next_col`` (``value`` of the following row in that order, NULL on the last).

    ``keys`` must order a group totally: a timestamp first, a unique column
    last. Rows whose group is NULL form a group of their own.
    """
    minute = F.floor(F.unix_micros(keys[0]) / F.lit(60_000_000))
    # A struct around a NULL is itself not NULL, so NULL groups join like any other.
    timed = df.withColumns({"_group": F.struct(F.col(group)), "_minute": minute, "_day": F.floor(minute / F.lit(_DAY)) * F.lit(_DAY)})

    # The busy days are few: written, their size is known and decides how they are joined.
    busy = materialize(
        timed.groupBy("_group", "_day").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_day_rows).select("_group", "_day", F.lit(True).alias("_busy")),
        work_dir(df.sparkSession, "busy_days"),
    )
    sliced = timed.join(busy, ["_group", "_day"], "left").withColumn("_slice", F.when(F.col("_busy"), F.col("_minute")).otherwise(F.col("_day")))

    w = Window.partitionBy("_group", "_slice").orderBy(*[F.col(k).desc() for k in keys])
    local = sliced.withColumn("_local_rn", F.row_number().over(w)).withColumn("_local_next", F.lead(value).over(w))

    # One row per slice: its size and the value of its first row in the order.
    slices = sliced.groupBy("_group", "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(*keys, F.col(value).alias("_v"))).getField("_v").alias("_first_value"),
    )
    sw = Window.partitionBy("_group").orderBy(F.col("_slice").desc())
    slices = slices.select(
        "_group",
        "_slice",
        F.coalesce(F.sum("_n").over(sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first_value").over(sw).alias("_next_slice_first"),
    )
    return (
        local.join(slices, ["_group", "_slice"])
        .withColumn(rank_col, (F.col("_before") + F.col("_local_rn")).cast("int"))
        .withColumn(next_col, F.coalesce(F.col("_local_next"), F.col("_next_slice_first")))
        .select(*df.columns, rank_col, next_col)
    )
