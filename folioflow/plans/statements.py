"""Import of account statements that carry no transaction ids.

Statement lines are paired with ledger rows of equal content and a near date.
What finds no partner joins the ledger.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, UTC, Settings
from ..functions.exprs import date_lit, ts_lit
from ..session import work_dir
from ..sources.tables import Tables
from ..storage import exists, materialize

CONTENT = ["account_id", "symbol", "action", "shares", "price"]
LEDGER = [*CONTENT, "transaction_id", "transaction_date"]
MAX_DAYS = 7


def _by_day(rows: DataFrame, date: str, name: str) -> DataFrame:
    """For every content, its days in order with the number of rows on each."""
    days = rows.groupBy("content", date).agg(F.count(F.lit(1)).cast("int").alias("n"))
    return days.groupBy("content").agg(F.array_sort(F.collect_list(F.struct(F.col(date).alias("day"), "n"))).alias(name))


def _pairings(lines: Column, ledger: Column) -> Column:
    """How many lines of each day pair with ledger rows of each day: fewest days apart first, then earliest ledger day, then earliest line.

    Rows of one content and day are alike, so only their numbers matter. Both
    lists have at most one entry a calendar day.
    """

    def candidate(row: Column, i: Column, line: Column, j: Column) -> Column:
        apart = F.abs(F.date_diff(line["day"], row["day"]))
        return F.struct(apart.alias("apart"), row["day"].alias("ledger_day"), line["day"].alias("line_day"), i.alias("i"), j.alias("j"))

    every = F.flatten(F.transform(ledger, lambda row, i: F.transform(lines, lambda line, j: candidate(row, i, line, j))))
    candidates = F.array_sort(F.filter(every, lambda c: c["apart"] <= MAX_DAYS))
    start = F.struct(
        F.transform(ledger, lambda r: r["n"]).alias("rows"), F.transform(lines, lambda r: r["n"]).alias("lines"),
        F.array().cast("array<struct<ledger_day:date,line_day:date,n:int>>").alias("pairs"),
    )

    def pair(state: Column, c: Column) -> Column:
        n = F.least(F.get(state["rows"], c["i"]), F.get(state["lines"], c["j"]))

        def without(side: str, at: str) -> Column:
            return F.transform(state[side], lambda left, k: F.when(k == c[at], left - n).otherwise(left)).alias(side)

        found = F.array(F.struct(c["ledger_day"].alias("ledger_day"), c["line_day"].alias("line_day"), n.alias("n")))
        return F.when(n > 0, F.struct(without("rows", "i"), without("lines", "j"), F.concat(state["pairs"], found).alias("pairs"))).otherwise(state)

    return F.aggregate(candidates, start, pair)["pairs"]


def match_statement(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every statement line (content and ``booked_on``) as 'known' with its ledger row, or as 'new'.

    Each line and each ledger row pairs at most once; of ledger rows alike in
    content and day, the one with the smallest id goes first. Lines are
    counted by content and day before they meet the ledger, so a line repeated
    many times costs one entry, and lines that stay unmatched are told by their
    number.
    """
    content = F.struct(*CONTENT).alias("content")
    lines, ledger = lines.select(content, "booked_on"), ledger.select(content, "transaction_id", "transaction_date")
    counts = _by_day(lines, "booked_on", "lines").join(_by_day(ledger, "transaction_date", "ledger"), "content", "left")
    paired = counts.withColumn("pairs", F.coalesce(_pairings(F.col("lines"), F.col("ledger")), F.array().cast("array<struct<ledger_day:date,line_day:date,n:int>>")))

    # Ledger rows of one content and day are used up in the order of the pairings.
    pairs = paired.select("content", F.posexplode("pairs").alias("at", "p")).select("content", "at", "p.*")
    so_far = Window.partitionBy("content", "ledger_day").orderBy("at")
    pairs = pairs.withColumn("last", F.sum("n").over(so_far)).withColumn("first", F.col("last") - F.col("n") + 1)
    place = F.row_number().over(Window.partitionBy("content", "transaction_date").orderBy(F.col("transaction_id").asc_nulls_first()))
    known = (
        ledger.withColumn("place", place).join(pairs.withColumnRenamed("ledger_day", "transaction_date"), ["content", "transaction_date"])
        .where(F.col("place").between(F.col("first"), F.col("last")))
        .select("content.*", F.col("line_day").alias("booked_on"), F.lit("known").alias("status"), "transaction_id", "transaction_date")
    )

    def matched(line: Column) -> Column:
        return F.aggregate(F.filter("pairs", lambda p: p["line_day"] == line["day"]), F.lit(0), lambda n, p: n + p["n"])

    left = paired.select("content", F.inline(F.transform("lines", lambda line: F.struct(line["day"].alias("booked_on"), (line["n"] - matched(line)).alias("n")))))
    new = left.where("n > 0").select(
        "content.*", "booked_on", F.explode(F.array_repeat(F.lit("new"), F.col("n"))).alias("status"), F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("date").alias("transaction_date")
    )
    return known.union(new)


def import_statement(lines: DataFrame, ledger: DataFrame, root: str) -> DataFrame:
    """Match ``lines`` with ``ledger`` and what earlier imports into ``root`` added, then append the new ones, dated as booked.

    Importing the same statement again finds every line known and appends nothing.
    """
    spark, log = lines.sparkSession, os.path.join(root, "imported")
    if exists(spark, log):
        ledger = ledger.select(*LEDGER).union(spark.read.parquet(log).select(*LEDGER))
    number = 0
    while exists(spark, f"{root}/matches/import={number}"):
        number += 1
    result = materialize(match_statement(lines, ledger), f"{root}/matches/import={number}")
    new = result.where("status = 'new'").select(*CONTENT, "transaction_id", F.col("booked_on").alias("transaction_date"))
    if not new.isEmpty():
        new.write.mode("overwrite").parquet(f"{log}/import={number}")
    return result


def import_statement_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT, cutoff: dt.datetime | None = None, first_day: dt.date = dt.date(2025, 10, 1), root: str | None = None
) -> DataFrame:
    """Transactions since ``first_day`` taken as a statement without ids and matched with the ledger as it stood at ``cutoff``."""
    cutoff = cutoff or dt.datetime(2025, 12, 1, tzinfo=UTC)
    rows = Tables(spark, folder).transactions.distinct()
    lines = rows.where(F.col("transaction_date") >= date_lit(first_day)).select(*CONTENT, F.coalesce("settlement_date", "transaction_date").alias("booked_on"))
    return import_statement(lines, rows.where(F.col("created_at") < ts_lit(cutoff)), root or work_dir(spark, "statement_import"))
