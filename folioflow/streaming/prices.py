"""Streaming jobs: landed last trades into the price store, the live latest price, and hourly bars.

All read Parquet files as a Structured Streaming file source and process
each micro-batch with ``foreachBatch``, where the batch is an ordinary
DataFrame (windows, anti-joins and writes are allowed). Each batch writes
into a folder named by its batch id with mode overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it; the
streaming checkpoint records which batches are done, so a restart resumes
where the last committed batch ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import ts_lit
from ..operators import constraints as C
from ..operators import prices as P
from ..plans import ingest as I
from ..schemas import PRICE_LAYOUT, schema
from ..session import work_dir
from ..sources import landed as L
from ..sources.tables import Tables
from ..storage import exists, within_range


def file_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """One table in ``folder`` read as a stream: ``<table>.parquet``, a file or a folder of files, and numbered ``<table>-<number>.parquet``.

    A micro-batch takes all files that have arrived unless ``files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(schema(table))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{{{table}.parquet,{table}-[0-9]*.parquet}}")


def _batches(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


# ---------------------------------------------------------------- price ingest


def ingest_batch(batch: DataFrame, batch_id: int, store: I.PriceStore, settings: Settings) -> str:
    """One micro-batch: parse, check against the clock of each landing, append the first landing of each key the base lacks."""
    quotes = I.quote_rows(L.parse_last_trades(batch), settings.source_label)
    checked = C.check_rows(quotes, C.price_rules(settings, now=F.col("received_at"))).where(F.col("accepted"))
    first = I.first_landings(checked.drop("accepted", "failed_rules"))
    # Only stored keys inside the batch's time range can match.
    known = within_range(store.base[0].select(*store.keys), first, "timestamp")
    if known is not None:
        first = first.join(known, store.keys, "left_anti")
    rows = I.with_audit_columns(first, settings).withColumns({"created_at": F.col("received_at"), "stream_batch": F.lit(batch_id)})
    out = os.path.join(store.log_path, f"batch=stream-{batch_id}")
    rows.write.mode("overwrite").parquet(out)
    return out


def run_price_ingest(spark: SparkSession, source: DataFrame, store: I.PriceStore, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Process everything available on ``source`` (resuming from ``root``) and return the streamed rows of the price store so far."""
    query = (
        source.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, store, settings) and None)
        .option("checkpointLocation", os.path.join(root, "checkpoint", store.version))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = store.log()
    rows = spark.createDataFrame([], schema("raw_market_data")) if log is None else I.first_landings(log.where("stream_batch is not null"))
    return rows.select("symbol", "timestamp", *[c for c in PRICE_LAYOUT if c not in ("symbol", "timestamp")])


def stream_price_ingest_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Stream landed last trades into price rows the store lacks, resumable after a stop."""
    root = root or work_dir(spark, "price_store")
    return run_price_ingest(spark, file_stream(spark, folder, "landed_responses"), I.price_store(spark, Tables(spark, folder).market, root), root, settings)


# ---------------------------------------------------------------- latest fresh price

STATE_COLUMNS = ("symbol", "price", "volume", "timestamp", "created_at", "id")


def latest_state(spark: SparkSession, state_path: str, before: int | None = None):
    """(batch id, rows) of the newest committed state version, optionally before a batch."""
    if not exists(spark, state_path):
        return None, None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(state_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if before is None or v < before:
                versions.append(v)
    if not versions:
        return None, None
    v = max(versions)
    return v, spark.read.parquet(os.path.join(state_path, f"v={v}"))


def update_state(batch: DataFrame, previous: DataFrame | None, settings: Settings) -> DataFrame:
    """Top two valid observable rows per symbol over the previous state and the batch, and all later ones.

    The top two of a union are the top two of the parts' top twos, so older
    rows can go. Rows dated after the valuation instant wait in the state
    until a later run can observe them.
    """
    rows = P.valid_prices(batch, settings).select(*STATE_COLUMNS)
    if previous is not None:
        rows = rows.unionByName(previous.select(*STATE_COLUMNS))
    later = rows.where(F.col("timestamp") > ts_lit(settings.as_of))
    return P.top_two(P.observable(rows, settings)).drop("rn").unionByName(later)


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def run_latest_fresh_prices(spark: SparkSession, source: DataFrame, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Process everything available on ``source`` (resuming from ``root``) and return the latest fresh prices.

    Each batch writes a new state version from the previous one. The two
    newest versions are kept (a batch replayed after a crash reads the one
    before it); older versions this run wrote are removed as it goes.
    """
    state_path = os.path.join(root, "state")
    written: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, previous = latest_state(spark, state_path, before=batch_id)
        update_state(batch, previous, settings).write.mode("overwrite").parquet(os.path.join(state_path, f"v={batch_id}"))
        written.append(batch_id)
        for old in [v for v in written if v < batch_id - 1]:
            _remove(spark, os.path.join(state_path, f"v={old}"))
            written.remove(old)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _, state = latest_state(spark, state_path)
    if state is None:
        state = spark.createDataFrame([], schema("raw_market_data"))
    return P.latest_fresh_prices(state, settings)


def stream_latest_fresh_prices_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Maintain the newest fresh valid price per symbol while price files arrive."""
    base = root or work_dir(spark, "latest_price_stream")
    return run_latest_fresh_prices(spark, file_stream(spark, folder, "raw_market_data"), base, settings)


# ---------------------------------------------------------------- hourly bars


def run_hourly_bars(spark: SparkSession, source: DataFrame, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Process everything available on ``source`` (resuming from ``root``) and return the hourly bars so far.

    A correction can change any earlier bar, so each batch stores its valid
    prices, a few narrow columns, and the bars are built from all of them.
    """
    log_path = os.path.join(root, "valid_prices")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = P.valid_prices(batch, settings).select("symbol", "timestamp", "created_at", "id", "price")
        rows.write.mode("overwrite").parquet(os.path.join(log_path, f"batch={batch_id}"))

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = _batches(spark, log_path)
    return P.hourly_bars(spark.createDataFrame([], schema("raw_market_data")) if log is None else log, settings)


def stream_hourly_bars_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Build hourly price bars while price files arrive, late rows and corrections included."""
    return run_hourly_bars(spark, file_stream(spark, folder, "raw_market_data"), root or work_dir(spark, "hourly_bars"), settings)


# Expected-result SQL (DuckDB) of the streamed price ingest once every response has arrived.
STREAM_PRICE_INGEST_SQL = (
    "WITH q AS (" + L.PARSE_LAST_TRADES_SQL + "), ok AS (SELECT * FROM q WHERE symbol IS NOT NULL AND length(symbol) <= 20 "
    "AND price > 0 AND price BETWEEN 0.01 AND 100000 AND COALESCE(volume >= 0, true) AND \"timestamp\" IS NOT NULL "
    "AND \"timestamp\" <= timezone('UTC', received_at)), "
    "f AS (SELECT *, row_number() OVER (PARTITION BY symbol, \"timestamp\" ORDER BY received_at, response_id) AS rn FROM ok) "
    "SELECT symbol, \"timestamp\", price, volume, CAST(NULL AS DECIMAL(19,4)) AS open_price, CAST(NULL AS DECIMAL(19,4)) AS high_price, "
    "CAST(NULL AS DECIMAL(19,4)) AS low_price, price AS close_price, price AS adjusted_close, 'polygon' AS source "
    "FROM f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM raw_market_data m WHERE m.symbol = f.symbol "
    "AND timezone('UTC', m.\"timestamp\") = f.\"timestamp\")"
)
