"""Account values kept current while last trades stream into the shared price store.

Each micro-batch values only the symbols it brought prices for, before and
after it, and stores what that changes for each account and day. The values
are the sum of these changes. All amounts are exact decimals, so the sum is
the same as that of a full rebuild, in whatever order prices arrive.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import date_lit, utc_date
from ..operators.prices import observable, valid_prices
from ..operators.returns import account_positions
from ..plans import ingest as I
from ..session import work_dir
from ..sources import landed as L
from ..sources.tables import Tables
from ..storage import current_version, exists, materialize
from .prices import file_stream, ingest_batch

VALUE = "decimal(38,12)"


def closes_by_slot(prices: DataFrame, days: int, settings: Settings) -> DataFrame:
    """Each symbol's newest valid price on each of the last ``days`` days (slots 1, 2...) and before them (slot 0).

    ``prices`` has one row per symbol and time.
    """
    first = settings.today - dt.timedelta(days=days - 1)
    slot = F.greatest(F.lit(0), F.date_diff(utc_date("timestamp"), date_lit(first)) + 1).alias("slot")
    return valid_prices(observable(prices, settings), settings).groupBy("symbol", slot).agg(F.max(F.struct("timestamp", "price")).alias("last"))


def _day_values(slots: DataFrame, days: int, sign: int) -> DataFrame:
    """The price of each symbol on every day from its first on, and 1 for priced, both times ``sign``."""
    following = F.lead("slot", 1, days + 1).over(Window.partitionBy("symbol").orderBy("slot"))
    until = slots.withColumn("until", following - 1).where("until >= 1")
    return until.select("symbol", F.explode(F.sequence(F.greatest("slot", F.lit(1)), F.col("until"))).alias("day"), (F.col("last.price") * sign).cast("decimal(9,4)").alias("price"), F.lit(sign).alias("priced"))


def _changes(positions: DataFrame, values: DataFrame) -> DataFrame:
    """What changed prices are worth to each account and day."""
    moved = values.groupBy("symbol", "day").agg(F.sum("price").cast("decimal(9,4)").alias("price"), F.sum("priced").alias("priced")).where("price != 0 or priced != 0")
    worth = F.col("shares").cast("decimal(20,8)") * F.col("price")
    return positions.join(moved, "symbol").groupBy("account_id", "day").agg(F.sum(worth).cast(VALUE).alias("value"), F.sum("priced").alias("priced"))


def run_live_values(
    spark: SparkSession, source: DataFrame, holdings: DataFrame, store: I.PriceStore, root: str, settings: Settings = DEFAULT, days: int = 30
) -> DataFrame:
    """Process everything available on ``source`` (resuming from ``root``) and return each account's value on each of the last ``days`` days."""
    positions = account_positions(holdings)
    path = os.path.join(root, "values", store.version)
    start, base = os.path.join(path, "changes", "batch=-1"), os.path.join(path, "closes")
    if not exists(spark, f"{start}/_SUCCESS"):
        _changes(positions, _day_values(materialize(closes_by_slot(store.base[0], days, settings), base), days, 1)).write.mode("overwrite").parquet(start)
    closes = spark.read.parquet(base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = spark.read.parquet(ingest_batch(batch, batch_id, store, settings)).select("symbol").distinct()
        log = store.log().where(F.col("stream_batch").isNotNull()).join(arrived, "symbol", "left_semi")
        known = closes.join(arrived, "symbol", "left_semi")

        def values(landed: DataFrame, sign: int) -> DataFrame:
            slots = known.unionByName(closes_by_slot(I.first_landings(landed), days, settings))
            return _day_values(slots.groupBy("symbol", "slot").agg(F.max("last").alias("last")), days, sign)

        both = values(log.where(F.col("stream_batch") < batch_id), -1).union(values(log.where(F.col("stream_batch") <= batch_id), 1))
        _changes(positions, both).write.mode("overwrite").parquet(os.path.join(path, "changes", f"batch={batch_id}"))

    query = source.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(root, "checkpoint", store.version)).trigger(availableNow=True).start()
    query.awaitTermination()
    sums = spark.read.parquet(os.path.join(path, "changes")).groupBy("account_id", "day").agg(F.sum("value").alias("value"), F.sum("priced").alias("priced"))
    grid = positions.groupBy("account_id").agg(F.count(F.lit(1)).alias("positions")).withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(days))))
    return grid.join(sums, ["account_id", "day"], "left").select(
        "account_id", F.date_add(date_lit(settings.today - dt.timedelta(days=days)), F.col("day")).alias("value_date"), "positions",
        F.coalesce("priced", F.lit(0)).cast("long").alias("priced_positions"), F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("total_value"),
    )


def live_account_values_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, days: int = 30, root: str | None = None) -> DataFrame:
    """Each account's value over recent days, current with the last trades streamed in; the price store is repaired before the first one."""
    root, t = root or work_dir(spark, "price_store"), Tables(spark, folder)
    if current_version(spark, os.path.join(root, "prices")) is None:
        I.repair_price_store(t.market, root)
    return run_live_values(spark, file_stream(spark, folder, "landed_responses"), t.holdings, I.price_store(spark, t.market, root), root, settings, days)


# Expected-result SQL (DuckDB, default settings) once every response has arrived: the repaired table plus the first landing of each key it lacks.
LIVE_ACCOUNT_VALUES_SQL = (
    "WITH q AS (" + L.PARSE_LAST_TRADES_SQL + "), landed AS (SELECT symbol, timezone('UTC', \"timestamp\") AS at_, price, row_number() OVER (PARTITION BY symbol, \"timestamp\" "
    "ORDER BY received_at, response_id) AS rn FROM q WHERE length(symbol) <= 20 AND price BETWEEN 0.01 AND 100000 AND COALESCE(volume >= 0, true) AND \"timestamp\" <= timezone('UTC', received_at)), "
    "cleaned AS (SELECT symbol, \"timestamp\" AS at_, arg_max(price, (created_at, id)) AS price FROM raw_market_data GROUP BY ALL), "
    "store AS (SELECT * FROM cleaned UNION ALL SELECT symbol, at_, price FROM landed l WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM cleaned c WHERE c.symbol = l.symbol AND c.at_ = l.at_)), "
    "closes AS (SELECT symbol, CAST(timezone('UTC', at_) AS DATE) AS d, arg_max(price, at_) AS close FROM store WHERE price > 0.01 AND price < 50000 "
    "AND at_ BETWEEN TIMESTAMPTZ '2023-12-31 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:00:00+00' GROUP BY ALL), "
    "pos AS (SELECT account_id, symbol, SUM(shares) AS shares FROM raw_portfolio_holdings WHERE shares > 0 AND avg_cost > 0 GROUP BY ALL), "
    "days AS (SELECT CAST(d AS DATE) AS value_date FROM generate_series(TIMESTAMP '2025-12-02', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)), "
    "held AS (SELECT * FROM pos CROSS JOIN days) "
    "SELECT h.account_id, h.value_date, COUNT(*) AS positions, COUNT(c.close) AS priced_positions, SUM(CAST(h.shares AS DOUBLE) * COALESCE(CAST(c.close AS DOUBLE), 0)) AS total_value "
    "FROM held h ASOF LEFT JOIN closes c ON c.symbol = h.symbol AND c.d <= h.value_date GROUP BY ALL"
)
