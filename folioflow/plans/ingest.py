"""Ingest and load jobs: landed responses to price rows, snapshots, appends.

Loads follow one pattern: check rows against the stored table's rules,
quarantine what fails with its reasons, keep one row per key, and append
only keys the store lacks (or replace a snapshot once, after checking). A
rerun over the same inputs therefore adds nothing.

Each load job keeps its tables in ``root`` and goes on with what it finds
there; without a ``root`` it starts a new folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StructField, StructType, TimestampType

from ..config import CORE_ACTIONS, DEFAULT, Settings
from ..functions.exprs import date_lit, ntz_lit, ts_lit
from ..functions.local import with_one_row
from ..operators import constraints as C
from ..operators import holdings as H
from ..operators import transactions as T
from ..operators.valuation import reusable_quotes
from ..schemas import PRICE_COLUMNS, PRICE_LAYOUT, TABLE_COLUMNS
from ..schemas import schema as schemas_schema
from ..session import work_dir
from ..sources import landed as L
from ..sources.tables import Tables
from ..storage import KeyedStore, current_table, current_version, exists, first_per_key, next_version, replace_table, staged, with_year_month, write_time_partitioned

# ---------------------------------------------------------------- quotes


def active_quotes(landed: DataFrame, holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Parsed last trades whose symbol is actively held (exact match)."""
    active = H.active_symbols(holdings, settings)
    return L.parse_last_trades(landed).join(active, "symbol", "left_semi")


def quote_rows(quotes: DataFrame, source: str) -> DataFrame:
    """Quotes in the ten-column price layout (a last trade has no bar fields)."""
    none = F.lit(None).cast("decimal(19,4)")
    return quotes.select(
        "symbol",
        "price",
        "volume",
        none.alias("open_price"),
        none.alias("high_price"),
        none.alias("low_price"),
        F.col("price").alias("close_price"),
        F.col("price").alias("adjusted_close"),
        "timestamp",
        F.lit(source).alias("source"),
        "received_at",
        "response_id",
    )


def price_snapshot(landed: DataFrame, holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Newest landed quote per actively held symbol, in the price layout."""
    newest = first_per_key(active_quotes(landed, holdings, settings), ["symbol"], ["received_at", "response_id"], largest=True)
    rows = quote_rows(newest, settings.source_label)
    return rows.withColumn(
        "close_price", F.coalesce(F.when(F.col("close_price") != 0, F.col("close_price")), F.col("price"))
    ).select(*PRICE_LAYOUT)


def conform_snapshot(snapshot: DataFrame, source: str = "polygon", blank_volume: bool = False) -> DataFrame:
    """Prepare a snapshot for loading; an empty snapshot is an error.

    The snapshot, one row a symbol, is checkpointed, so the look at its first row costs no second computation.
    """
    snapshot = reusable_quotes(snapshot)
    if snapshot.isEmpty():
        raise ValueError("empty price snapshot: nothing to load")
    none = F.lit(None).cast("decimal(19,4)")
    return snapshot.select(
        "symbol",
        "price",
        (F.lit(None).cast("bigint") if blank_volume else F.col("volume")).alias("volume"),
        none.alias("open_price"),
        none.alias("high_price"),
        none.alias("low_price"),
        F.col("price").alias("close_price"),
        F.col("price").alias("adjusted_close"),
        "timestamp",
        F.lit(source).alias("source"),
    )


def failed_symbols(landed: DataFrame, holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    active = H.active_symbols(holdings, settings)
    return active.join(price_snapshot(landed, holdings, settings).select("symbol"), "symbol", "left_anti")


class PriceStore(KeyedStore):
    """The one price store that loads, streams, repair and valuation share: a base table plus what was appended to it.

    The base is the newest repaired version in ``root/prices``, or the raw
    table before the first repair. Each version has an appended log of its own,
    because a repair takes the earlier log into the new version. A stream may
    bring the same key in several batches; the landing received first counts.
    """

    def __init__(self, spark: SparkSession, market: DataFrame, root: str):
        path = os.path.join(root, "prices")
        repaired = current_table(spark, path)
        self.version = current_version(spark, path) or "version=000000"
        super().__init__(
            spark, os.path.join(root, "appended", self.version), list(PRICE_COLUMNS), ["symbol", "timestamp"],
            base=[market if repaired is None else repaired], range_key="timestamp",
        )

    def log(self) -> DataFrame | None:
        """Everything appended, with ``received_at``, ``response_id`` and ``stream_batch`` of streamed landings."""
        if not exists(self.spark, self.log_path):
            return None
        landing = StructType().add("received_at", TimestampType()).add("response_id", LongType()).add("stream_batch", IntegerType())
        layout = StructType([*schemas_schema("raw_market_data").fields, *landing.fields])
        return self.spark.read.schema(layout).parquet(self.log_path)

    def appended(self) -> DataFrame | None:
        log = self.log()
        return None if log is None else first_landings(log).select(*self.columns)


def first_landings(log: DataFrame) -> DataFrame:
    """One row per symbol and time of an appended log; a loaded row has no landing time and comes before streamed ones."""
    return first_per_key(log, ["symbol", "timestamp"], ["received_at", "response_id"])


def price_store(spark: SparkSession, market: DataFrame, root: str) -> PriceStore:
    return PriceStore(spark, market, root)


def with_audit_columns(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """id from the natural key (stable across retries) and landing times of the load."""
    key = F.concat_ws("|", F.col("symbol"), F.unix_micros("timestamp").cast("string"))
    return rows.withColumns(
        {"id": F.sha2(key, 256), "created_at": ts_lit(settings.as_of), "updated_at": ts_lit(settings.as_of)}
    )


def ingest_last_trades(landed: DataFrame, holdings: DataFrame, store: KeyedStore, settings: Settings = DEFAULT) -> DataFrame:
    """Append quotes of held symbols whose (symbol, timestamp) the store lacks."""
    rows = quote_rows(active_quotes(landed, holdings, settings), settings.source_label)
    checked = C.check_rows(rows, C.price_rules(settings)).where(F.col("accepted"))
    newest = first_per_key(checked.drop("accepted", "failed_rules"), ["symbol", "timestamp"], ["received_at", "response_id"], largest=True)
    return store.append_unseen(with_audit_columns(newest, settings)).select(*PRICE_LAYOUT)


# ---------------------------------------------------------------- backfill and profiles


def backfill_daily_bars(landed: DataFrame, path: str) -> DataFrame:
    """Write parsed daily bars partitioned by year and month, skipping keys already written."""
    spark = landed.sparkSession
    bars = first_per_key(L.parse_daily_bars(landed), ["symbol", "timestamp"], ["received_at", "response_id"], largest=True)
    cols = ["symbol", "timestamp", "price", "open_price", "high_price", "low_price", "close_price", "volume"]
    layout = with_year_month(bars.select(*cols)).schema
    with staged(bars.select(*cols), path) as new:
        if exists(spark, path):
            # Only the written months the new bars fall in can hold their keys:
            # the month bounds prune partition folders before any file is read.
            month = F.col("year") * 100 + F.col("month")
            lo, hi = with_year_month(new).agg(F.min(month), F.max(month)).first()
            if lo is not None:
                written = spark.read.schema(layout).parquet(path).where(month.between(lo, hi))
                new = new.join(written.select("symbol", "timestamp"), ["symbol", "timestamp"], "left_anti")
        write_time_partitioned(new, path, mode="append")
    return spark.read.schema(layout).parquet(path).select(*cols, "year", "month")


def repair_price_store(prices: DataFrame, root: str) -> DataFrame:
    """Keep one row per symbol and time: the one landed last, then the one with the largest id.

    Writes the cleaned store by year and month as the next version in
    ``root/prices`` and the rows set aside as the next version in
    ``root/set_aside``; the store before stays readable. ``copies`` counts the
    rows a key had, ``price_conflict`` tells whether their prices differed.
    Both are aggregates combined within each task, and the rows set aside are
    the difference of the two tables, so a key repeated many times meets in no
    single task and rows equal in every column are told apart too.
    """
    keys = ["symbol", "timestamp"]
    old = prices.select(*PRICE_COLUMNS)
    order = ["created_at", "id"]
    rest = [c for c in PRICE_COLUMNS if c not in keys + order]
    newest = old.groupBy(*keys).agg(
        F.max(F.struct(*order, *rest)).alias("_row"),
        F.count(F.lit(1)).alias("copies"),
        (F.min("price") != F.max("price")).alias("price_conflict"),
    )
    kept = newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in PRICE_COLUMNS], "copies", "price_conflict")
    spark = prices.sparkSession
    path = next_version(spark, os.path.join(root, "prices"))
    write_time_partitioned(kept, path)
    cleaned = spark.read.schema(with_year_month(kept).schema).parquet(path).select(*kept.columns)
    replace_table(old.exceptAll(cleaned.select(*PRICE_COLUMNS)), os.path.join(root, "set_aside"))
    return cleaned


def load_company_profiles(landed: DataFrame, path: str) -> DataFrame:
    newest = first_per_key(L.parse_company_info(landed), ["symbol"], ["received_at", "response_id"], largest=True)
    return replace_table(newest.drop("response_id", "received_at"), path)


# ---------------------------------------------------------------- snapshots and appends


def marked_holdings(batch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every row of a holdings batch with its ``status`` (kept, rejected or duplicate) and the rules it failed.

    Of accepted rows sharing (account_id, symbol) the latest updated_at, then
    the largest id, is kept. The pick is an aggregate (combined map-side, so
    even a pair repeated millions of times costs one row per task), and rows
    learn whether they were picked by a join on their unique id. There are
    about as many picks as holdings, so they are merged, not broadcast.
    """
    checked = C.check_rows(batch, C.holding_rules(settings))
    picks = first_per_key(
        checked.where(F.col("accepted")).select("account_id", "symbol", "updated_at", "id"),
        ["account_id", "symbol"],
        ["updated_at", "id"],
        largest=True,
    ).select("id", F.lit(True).alias("_kept"))
    return (
        checked.join(picks.hint("merge"), "id", "left")
        .withColumn(
            "status",
            F.when(~F.col("accepted"), F.lit("rejected"))
            .when(F.coalesce(F.col("_kept"), F.lit(False)), F.lit("kept"))
            .otherwise(F.lit("duplicate")),
        )
        .withColumn(
            "failed_rules",
            F.when(F.col("status") == "duplicate", F.array(F.lit("duplicate_account_symbol"))).otherwise(F.col("failed_rules")),
        )
        .drop("_kept", "accepted")
    )


def load_holdings_snapshot(batch: DataFrame, snapshot_path: str, quarantine_path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Quarantine bad and duplicate rows, then replace the whole snapshot once."""
    spark = batch.sparkSession
    quarantine_path = next_version(spark, quarantine_path)
    marked_holdings(batch, settings).write.partitionBy("status").parquet(quarantine_path)
    kept_path = os.path.join(quarantine_path, "status=kept")
    columns = [c for c, _ in TABLE_COLUMNS["raw_portfolio_holdings"]]
    if not exists(spark, kept_path):
        return spark.createDataFrame([], batch.schema).withColumn("cost_basis", H.cost_basis_col()).select(*_snapshot_columns())
    kept = spark.read.parquet(kept_path).select(*columns)
    written = replace_table(kept, snapshot_path)
    return written.withColumn("cost_basis", H.cost_basis_col()).select(*_snapshot_columns())


def _snapshot_columns() -> list[str]:
    return [
        "id", "account_id", "symbol", "shares", "avg_cost", "cost_basis", "sector",
        "industry", "asset_class", "currency", "updated_at", "created_at",
    ]


TRANSACTION_STORE_COLUMNS = (
    "transaction_id", "account_id", "transaction_date", "symbol", "action", "shares", "price", "fees",
    "total_amount", "currency", "exchange", "settlement_date", "notes", "source", "created_at",
)


def transaction_store(spark: SparkSession, log_path: str) -> KeyedStore:
    """Loaded transactions keyed by transaction_id; empty until the first load appends."""
    raw = dict((f.name, f) for f in schemas_schema("raw_transactions").fields)
    raw["total_amount"] = StructField("total_amount", DecimalType(19, 2))
    schema = StructType([raw[c] for c in TRANSACTION_STORE_COLUMNS])
    return KeyedStore(spark, log_path, list(TRANSACTION_STORE_COLUMNS), ["transaction_id"], schema=schema)


def load_recent_transactions(transactions: DataFrame, store: KeyedStore, quarantine_path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Append the last 30 days' valid transactions whose id the store lacks."""
    since = settings.today - dt.timedelta(days=settings.recent_days)
    batch = transactions.where(
        (F.col("transaction_date") >= date_lit(since)) & (F.col("transaction_date") <= date_lit(settings.today))
    ).dropDuplicates()
    # Rows without an id match no conflict; the second key spreads them over the join's partitions.
    spread = F.when(F.col("transaction_id").isNull(), F.pmod(F.xxhash64("account_id", "symbol", "shares", "price", "created_at"), F.lit(1024))).otherwise(F.lit(0))
    batch = batch.withColumn("_spread", spread.cast("int"))
    # An id carried by two different rows is a conflict: neither row is trusted.
    conflicts = (
        batch.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_versions"), F.max("_spread").alias("_spread"))
        .where(F.col("_versions") > 1)
        .select("transaction_id", "_spread", F.lit(True).alias("_conflict"))
    )
    checked = C.check_rows(batch, C.transaction_rules(settings)).join(conflicts, ["transaction_id", "_spread"], "left")
    extra = F.array_compact(
        F.array(
            F.when(F.col("action").isNull() | ~F.col("action").isin(*CORE_ACTIONS), F.lit("action_not_core")),
            F.when(F.coalesce(F.col("_conflict"), F.lit(False)), F.lit("transaction_id_conflict")),
        )
    )
    staged = checked.withColumn("failed_rules", F.array_sort(F.array_distinct(F.concat("failed_rules", extra)))).withColumn(
        "status", F.when(F.size("failed_rules") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    ).drop("_conflict", "_spread", "accepted")
    spark = transactions.sparkSession
    quarantine_path = next_version(spark, quarantine_path)
    staged.write.partitionBy("status").parquet(quarantine_path)
    ok_path = os.path.join(quarantine_path, "status=accepted")
    if not exists(spark, ok_path):
        return spark.createDataFrame([], _transaction_store_schema(transactions))
    ok = spark.read.parquet(ok_path).withColumn("total_amount", T.total_amount_col())
    return store.append_unseen(ok.select(*TRANSACTION_STORE_COLUMNS))


def _transaction_store_schema(transactions: DataFrame):
    return transactions.withColumn("total_amount", T.total_amount_col()).select(*TRANSACTION_STORE_COLUMNS).schema


def append_new_keys(batch: DataFrame, store: KeyedStore, order: list[str]) -> DataFrame:
    """Append one row per unseen key: the first by ``order`` among the batch's rows."""
    first = first_per_key(batch, store.keys, order)
    return store.append_unseen(first)


# Natural-key columns a missing id is derived from, so a retried load gets the same ids.
ID_SOURCES = {
    "raw_market_data": ("symbol", "timestamp"),
    "raw_benchmark_data": ("symbol", "timestamp"),
    "raw_portfolio_holdings": ("account_id", "symbol"),
    "raw_economic_indicators": ("indicator_name", "indicator_date"),
}


def table_defaults(table: str, settings: Settings = DEFAULT) -> dict:
    """Column defaults of a stored table, used for columns a batch lacks."""
    now = ts_lit(settings.as_of)
    price_key = F.concat_ws("|", F.col("symbol"), F.unix_micros("timestamp").cast("string"))
    return {
        "raw_market_data": {"id": F.sha2(price_key, 256), "source": F.lit("polygon"), "created_at": now, "updated_at": now},
        "raw_benchmark_data": {"id": F.sha2(price_key, 256), "source": F.lit("polygon"), "created_at": now},
        "raw_portfolio_holdings": {
            "id": F.sha2(F.concat_ws("|", F.col("account_id"), F.col("symbol")), 256),
            "account_id": F.lit("default"),
            "asset_class": F.lit("equity"),
            "currency": F.lit("USD"),
            "created_at": now,
            "updated_at": now,
        },
        "raw_transactions": {
            "account_id": F.lit("default"),
            "fees": F.lit("0.00").cast("decimal(10,2)"),
            "currency": F.lit("USD"),
            "source": F.lit("alpaca"),
            "created_at": now,
        },
        "raw_economic_indicators": {
            "id": F.sha2(F.concat_ws("|", F.col("indicator_name"), F.col("indicator_date").cast("string")), 256),
            "frequency": F.lit("daily"),
            "created_at": now,
        },
    }[table]


def apply_defaults(batch: DataFrame, settings: Settings = DEFAULT, table: str = "raw_transactions") -> DataFrame:
    """Fill the stored table's defaults into columns the batch lacks (explicit NULLs stay).

    A default that derives from other columns (a hashed id) is filled only when
    those columns are present; columns come out in the stored table's order.
    """
    missing = {}
    for name, value in table_defaults(table, settings).items():
        if name not in batch.columns:
            missing[name] = value
    out = batch
    if missing:
        # Fill plain defaults first, so a derived one may use them (id from account_id).
        plain = {k: v for k, v in missing.items() if k != "id"}
        out = out.withColumns(plain) if plain else out
        if "id" in missing and set(ID_SOURCES[table]) <= set(out.columns):
            out = out.withColumn("id", missing["id"])
    order = [c for c, _ in TABLE_COLUMNS[table]]
    return out.select(*[c for c in order if c in out.columns], *[c for c in out.columns if c not in order])


def run_audit_row(market: DataFrame, holdings: DataFrame, transactions: DataFrame, settings: Settings = DEFAULT, run_id: str | None = None) -> DataFrame:
    """One run-log row counting the records the day's three loads processed."""
    landed_today = (F.col("created_at") >= ts_lit(settings.midnight())) & (F.col("created_at") < ts_lit(settings.midnight(-1)))
    one = F.count(F.lit(1))
    counts = with_one_row(
        with_one_row(market.where(landed_today).agg(one.alias("p")), holdings.agg(one.alias("h"))),
        transactions.where(landed_today).agg(one.alias("t")),
    )
    rid = run_id or f"manual__{settings.as_of.isoformat()}"
    return counts.select(
        F.lit("daily_refresh").alias("dag_id"),
        F.lit(rid).alias("run_id"),
        F.lit("record_run").alias("task_id"),
        ntz_lit(settings.as_of).alias("start_time"),
        F.lit("SUCCESS").alias("status"),
        (F.coalesce(F.col("p"), F.lit(0)) + F.coalesce(F.col("h"), F.lit(0)) + F.coalesce(F.col("t"), F.lit(0))).cast("bigint").alias("records_processed"),
        F.lit(None).cast("string").alias("error_message"),
    )


RUN_LOG_COLUMNS = ("dag_id", "run_id", "task_id", "start_time", "status", "records_processed", "error_message")


def run_log(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, list(RUN_LOG_COLUMNS), ["run_id"])


# ---------------------------------------------------------------- jobs


def price_snapshot_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Current quote per held symbol from the landed last trades, in the price layout."""
    t = Tables(spark, folder)
    return price_snapshot(t.landed, t.holdings, settings)


def conform_snapshot_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, source: str = "polygon", blank_volume: bool = False) -> DataFrame:
    """The price snapshot prepared for loading; an empty snapshot is an error."""
    return conform_snapshot(price_snapshot_job(spark, folder, settings), source, blank_volume)


def failed_symbols_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Held symbols for which no usable last-trade quote was landed."""
    t = Tables(spark, folder)
    return failed_symbols(t.landed, t.holdings, settings)


def parse_last_trades_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """One quote per valid landed last-trade response."""
    return L.parse_last_trades(Tables(spark, folder).landed)


def parse_open_close_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """One bar per valid landed open-close response, dated at the requested day."""
    return L.parse_open_close(Tables(spark, folder).landed)


def parse_daily_bars_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """One price row per bar of each valid landed daily-bars response."""
    return L.parse_daily_bars(Tables(spark, folder).landed)


def parse_company_info_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """One profile row per valid landed company-information response."""
    return L.parse_company_info(Tables(spark, folder).landed)


def ingest_last_trades_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Append quotes of held symbols whose symbol and time the price store lacks."""
    t = Tables(spark, folder)
    store = price_store(spark, t.market, root or work_dir(spark, "price_store"))
    return ingest_last_trades(t.landed, t.holdings, store, settings)


def backfill_daily_bars_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Write parsed daily bars partitioned by year and month, skipping keys already written."""
    return backfill_daily_bars(Tables(spark, folder).landed, root or work_dir(spark, "daily_bars"))


def repair_price_store_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """The price store in ``root`` without replays and superseded corrections; what was set aside has a table of its own."""
    root = root or work_dir(spark, "price_store")
    return repair_price_store(price_store(spark, Tables(spark, folder).market, root).read(), root)


def load_company_profiles_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """One current profile per symbol from the landed company information, written as a table."""
    return load_company_profiles(Tables(spark, folder).landed, root or work_dir(spark, "company_profiles"))


def load_holdings_snapshot_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Quarantine bad and duplicate holdings, then replace the snapshot once."""
    root = root or work_dir(spark, "holdings")
    return load_holdings_snapshot(Tables(spark, folder).holdings, os.path.join(root, "snapshot"), os.path.join(root, "quarantine"), settings)


def load_recent_transactions_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Quarantine bad recent transactions and append those with unseen ids."""
    root = root or work_dir(spark, "transactions")
    store = transaction_store(spark, os.path.join(root, "store"))
    return load_recent_transactions(Tables(spark, folder).transactions, store, os.path.join(root, "quarantine"), settings)


def append_new_keys_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, cutoff: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Append the rows landed at or after ``cutoff`` to the store of earlier rows."""
    cut = cutoff or dt.datetime(2025, 12, 30, tzinfo=dt.timezone.utc)
    market = Tables(spark, folder).market
    store = KeyedStore(
        spark,
        root or work_dir(spark, "price_store"),
        list(PRICE_COLUMNS),
        ["symbol", "timestamp"],
        base=[market.where(F.col("created_at") < ts_lit(cut))],
        range_key="timestamp",
    )
    return append_new_keys(market.where(F.col("created_at") >= ts_lit(cut)), store, ["created_at", "id"])


def append_new_indicators_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Store the first publication of each indicator and date; later revisions are ignored."""
    rows = Tables(spark, folder).raw_economic_indicators
    store = KeyedStore(spark, root or work_dir(spark, "economic_indicators"), rows.columns, ["indicator_name", "indicator_date"], range_key="indicator_date")
    return append_new_keys(rows, store, ["created_at", "id"])


def write_time_partitioned_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Write the price table partitioned by year and month and read it back."""
    market = Tables(spark, folder).market
    path = next_version(spark, root or work_dir(spark, "market_data_by_month"))
    write_time_partitioned(market, path)
    back = spark.read.schema(with_year_month(market).schema).parquet(path)
    return back.select(*PRICE_COLUMNS, "year", "month")


def record_run_audit_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, run_id: str | None = None, root: str | None = None) -> DataFrame:
    """Append one run-log row counting the records the day's loads processed."""
    t = Tables(spark, folder)
    log = run_log(spark, root or work_dir(spark, "run_log"))
    return log.append_unseen(run_audit_row(t.market, t.holdings, t.transactions, settings, run_id))



# Expected-result SQL (DuckDB, default settings) stating what the ingest and load jobs return.
_ACTIVE_SQL = "SELECT DISTINCT symbol FROM raw_portfolio_holdings WHERE shares > 0"

PRICE_SNAPSHOT_SQL = (
    "WITH q AS (" + L.PARSE_LAST_TRADES_SQL + "), a AS (SELECT * FROM q WHERE symbol IN (" + _ACTIVE_SQL + ")), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY received_at DESC, response_id DESC) AS rn FROM a) "
    "SELECT symbol, price, volume, CAST(NULL AS DECIMAL(19,4)) AS open_price, CAST(NULL AS DECIMAL(19,4)) AS high_price, "
    "CAST(NULL AS DECIMAL(19,4)) AS low_price, price AS close_price, price AS adjusted_close, \"timestamp\", 'polygon' AS source "
    "FROM n WHERE rn = 1"
)

CONFORM_SNAPSHOT_SQL = PRICE_SNAPSHOT_SQL

FAILED_SYMBOLS_SQL = "SELECT symbol FROM (" + _ACTIVE_SQL + ") WHERE symbol NOT IN (SELECT symbol FROM (" + PRICE_SNAPSHOT_SQL + "))"

INGEST_LAST_TRADES_SQL = (
    "WITH q AS (" + L.PARSE_LAST_TRADES_SQL + "), a AS (SELECT * FROM q WHERE symbol IN (" + _ACTIVE_SQL + ") "
    "AND length(symbol) <= 20 AND price > 0 AND price BETWEEN 0.01 AND 100000 AND (volume IS NULL OR volume >= 0) "
    "AND \"timestamp\" IS NOT NULL AND \"timestamp\" <= TIMESTAMP '2025-12-31 23:00:00'), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY symbol, \"timestamp\" ORDER BY received_at DESC, response_id DESC) AS rn FROM a) "
    "SELECT symbol, price, volume, CAST(NULL AS DECIMAL(19,4)) AS open_price, CAST(NULL AS DECIMAL(19,4)) AS high_price, "
    "CAST(NULL AS DECIMAL(19,4)) AS low_price, price AS close_price, price AS adjusted_close, \"timestamp\", 'polygon' AS source "
    "FROM n WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM raw_market_data m WHERE m.symbol = n.symbol "
    "AND timezone('UTC', m.\"timestamp\") = n.\"timestamp\")"
)

LOAD_COMPANY_PROFILES_SQL = (
    "SELECT * EXCLUDE (response_id, received_at, rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol "
    "ORDER BY received_at DESC, response_id DESC) AS rn FROM (" + L.PARSE_COMPANY_INFO_SQL + ")) WHERE rn = 1"
)

BACKFILL_DAILY_BARS_SQL = (
    "SELECT symbol, \"timestamp\", price, open_price, high_price, low_price, close_price, volume, "
    "CAST(year(\"timestamp\") AS INTEGER) AS year, CAST(month(\"timestamp\") AS INTEGER) AS month FROM ("
    "SELECT *, row_number() OVER (PARTITION BY symbol, \"timestamp\" ORDER BY received_at DESC, response_id DESC) AS rn FROM ("
    + L.PARSE_DAILY_BARS_SQL
    + ")) WHERE rn = 1"
)

APPEND_NEW_KEYS_SQL = """
WITH batch AS (SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY created_at, id) AS rn
               FROM raw_market_data WHERE created_at >= TIMESTAMPTZ '2025-12-30 00:00:00+00')
SELECT * EXCLUDE (rn) FROM batch b WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM raw_market_data s WHERE s.created_at < TIMESTAMPTZ '2025-12-30 00:00:00+00'
  AND s.symbol = b.symbol AND s."timestamp" = b."timestamp")
"""

APPEND_NEW_INDICATORS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY indicator_name, indicator_date ORDER BY created_at, id) AS rn
FROM raw_economic_indicators) WHERE rn = 1
"""

WRITE_TIME_PARTITIONED_SQL = """
SELECT *, CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year, CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month
FROM raw_market_data
"""

RECORD_RUN_AUDIT_SQL = """
SELECT 'daily_refresh' AS dag_id, 'manual__2025-12-31T23:00:00+00:00' AS run_id, 'record_run' AS task_id,
       TIMESTAMP '2025-12-31 23:00:00' AS start_time, 'SUCCESS' AS status,
       CAST((SELECT COUNT(*) FROM raw_market_data WHERE CAST(timezone('UTC', created_at) AS DATE) = DATE '2025-12-31')
          + (SELECT COUNT(*) FROM raw_portfolio_holdings)
          + (SELECT COUNT(*) FROM raw_transactions WHERE CAST(timezone('UTC', created_at) AS DATE) = DATE '2025-12-31') AS BIGINT) AS records_processed,
       CAST(NULL AS VARCHAR) AS error_message
"""

LOAD_HOLDINGS_SNAPSHOT_SQL = """
WITH ok AS (
  SELECT * FROM raw_portfolio_holdings
  WHERE account_id IS NOT NULL AND length(account_id) <= 100 AND symbol IS NOT NULL AND length(symbol) <= 20
    AND shares IS NOT NULL AND shares >= 0 AND avg_cost IS NOT NULL AND avg_cost > 0
    AND COALESCE(length(sector) <= 100, true) AND COALESCE(length(industry) <= 100, true)
    AND COALESCE(length(asset_class) <= 50, true) AND COALESCE(length(currency) <= 3, true)
), kept AS (SELECT *, row_number() OVER (PARTITION BY account_id, symbol ORDER BY updated_at DESC, id DESC) AS rn FROM ok)
SELECT id, account_id, symbol, shares, avg_cost, CAST(ROUND(shares * avg_cost, 2) AS DECIMAL(19,2)) AS cost_basis,
       sector, industry, asset_class, currency, updated_at, created_at
FROM kept WHERE rn = 1
"""

LOAD_RECENT_TRANSACTIONS_SQL = """
WITH batch AS (SELECT DISTINCT * FROM raw_transactions WHERE transaction_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
conflict AS (SELECT transaction_id FROM batch WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1),
ok AS (
  SELECT * FROM batch
  WHERE transaction_id IS NOT NULL AND length(transaction_id) <= 255 AND account_id IS NOT NULL AND length(account_id) <= 100
    AND transaction_date IS NOT NULL AND symbol IS NOT NULL AND length(symbol) <= 20
    AND action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')
    AND COALESCE(shares > 0, true) AND COALESCE(price > 0, true) AND COALESCE(fees >= 0, true)
    AND COALESCE(settlement_date >= transaction_date, true)
    AND COALESCE(length(currency) <= 3, true) AND COALESCE(length(exchange) <= 20, true) AND COALESCE(length(source) <= 50, true)
    AND transaction_id NOT IN (SELECT transaction_id FROM conflict)
)
SELECT transaction_id, account_id, transaction_date, symbol, action, shares, price, fees,
       CAST(ROUND(CASE WHEN action = 'BUY' THEN shares * price + fees WHEN action = 'SELL' THEN shares * price - fees
                       ELSE shares * price END, 2) AS DECIMAL(19,2)) AS total_amount,
       currency, exchange, settlement_date, notes, source, created_at
FROM ok
"""

REPAIR_PRICE_STORE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, COUNT(*) OVER k AS copies, MIN(price) OVER k <> MAX(price) OVER k AS price_conflict,
         row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY created_at DESC, id DESC) AS rn
  FROM raw_market_data WINDOW k AS (PARTITION BY symbol, "timestamp")
) WHERE rn = 1
"""
