"""The daily refresh as one batch job.

Steps, in order: append new prices from landed last trades; replace the
holdings snapshot; append recent transactions; score, log and gate quality;
if the gate passes, rebuild staging and the mart and run the source tests;
record the run. Every store lives under one warehouse folder, and every
write is keyed, so running the refresh again over the same inputs appends
nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, UTC, Settings
from ..functions.exprs import ts_lit
from ..functions.local import literal_frame
from ..operators import expectations as E
from ..operators import valuation as V
from ..plans import ingest as I
from ..plans import models as M
from ..plans import quality as QJ
from ..session import work_dir
from ..sources.tables import Tables
from ..storage import current_table, materialize

RESULT_DDL = (
    "prices_loaded bigint, holdings_loaded bigint, transactions_loaded bigint, overall_score double, "
    "gate_passed boolean, mart_rows bigint, records_processed bigint"
)


class Warehouse:
    """Folder layout of the stores one refresh reads and writes."""

    def __init__(self, spark: SparkSession, root: str, market: DataFrame):
        self.spark = spark
        self.root = root
        self.prices = I.price_store(spark, market, root)
        self.transactions = I.transaction_store(spark, self.path("transactions"))
        self.history = QJ.quality_history_store(spark, self.path("quality_history"))
        self.runs = I.run_log(spark, self.path("run_log"))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def holdings(self) -> DataFrame | None:
        return current_table(self.spark, self.path("holdings_snapshot"))


class Inputs(NamedTuple):
    """The tables one refresh reads."""

    landed: DataFrame
    market: DataFrame
    holdings: DataFrame
    transactions: DataFrame


def inputs(spark: SparkSession, folder: str, known_at: dt.datetime | None = None) -> Inputs:
    """The tables in ``folder``; with ``known_at``, without the responses, prices and transactions that landed later."""
    t = Tables(spark, folder)

    def known(rows: DataFrame, landed: str) -> DataFrame:
        return rows if known_at is None else rows.where(F.col(landed) <= ts_lit(known_at))

    return Inputs(known(t.landed, "received_at"), known(t.market, "created_at"), t.holdings, known(t.transactions, "created_at"))


def daily_refresh(spark: SparkSession, raw: Inputs, root: str, settings: Settings = DEFAULT, run_id: str | None = None) -> DataFrame:
    """One refresh of the stores under ``root``; one row of counts and the gate."""
    wh = Warehouse(spark, root, raw.market)
    rid = run_id or f"scheduled__{settings.as_of.isoformat()}"

    # The three loads touch different stores: run them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        loads = [
            pool.submit(lambda: I.ingest_last_trades(raw.landed, raw.holdings, wh.prices, settings).count()),
            pool.submit(
                lambda: I.load_holdings_snapshot(
                    raw.holdings, wh.path("holdings_snapshot"), wh.path("holdings_quarantine"), settings
                ).count()
            ),
            pool.submit(
                lambda: I.load_recent_transactions(
                    raw.transactions, wh.transactions, wh.path(f"transactions_quarantine/run={_slug(rid)}"), settings
                ).count()
            ),
        ]
        prices_loaded, holdings_loaded, transactions_loaded = [f.result() for f in loads]

    market = wh.prices.read()
    holdings = wh.holdings()
    if holdings is None:
        holdings = raw.holdings.limit(0)
    transactions = _as_raw_transactions(wh.transactions.read(), raw.transactions)
    summary = QJ.quality_check_run(market, holdings, transactions, wh.history, settings, dag_run_id=rid).collect()[0]

    mart_rows = 0
    if summary.gate_passed:
        tables = {
            "raw_market_data": market,
            "raw_portfolio_holdings": holdings,
            "raw_transactions": transactions,
            "data_quality_checks": wh.history.read(),
        }

        def run_tests() -> None:
            """Results and failing rows of the source tests; an error in them is stored and stops nothing else."""
            path = wh.path(f"source_tests/run={_slug(rid)}")
            try:
                materialize(E.source_test_results(QJ.store_failures(tables, f"{path}/failures")), f"{path}/results")
            except Exception as exc:  # the refresh goes on and is audited
                materialize(literal_frame(spark, [(str(exc) or type(exc).__name__,)], "error string"), f"{path}/error")

        # The mart and the source tests read the same stores and write
        # different tables: run them side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            mart = pool.submit(
                lambda: M.build_models(market, holdings, transactions, wh.path("portfolio_performance"), settings).count()
            )
            tested = pool.submit(run_tests)
            mart_rows = mart.result()
            tested.result()

    records = prices_loaded + holdings_loaded + transactions_loaded
    audit = I.run_audit_row(market.limit(0), holdings.limit(0), transactions.limit(0), settings, rid).withColumn(
        "records_processed", F.lit(records).cast("bigint")
    )
    wh.runs.append_unseen(audit)
    return literal_frame(
        spark,
        [(prices_loaded, holdings_loaded, transactions_loaded, float(summary.overall_score), bool(summary.gate_passed), mart_rows, records)],
        RESULT_DDL,
    )


def _as_raw_transactions(store_rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored transactions in the raw table's column order (total_amount is recomputed by staging)."""
    return store_rows.select(*raw.columns)


def _slug(text: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in text)


def daily_refresh_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """The whole daily refresh over a new warehouse folder; one row of counts and the gate."""
    return daily_refresh(spark, inputs(spark, folder), root or work_dir(spark, "warehouse"), settings)


def refresh_missed_days_job(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT,
    root: str | None = None,
    first_day: dt.date = dt.date(2025, 12, 25),
    last_day: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """Catch up after an outage: the refresh of each weekday from first to last day, in order, on the same stores.

    A day sees what had landed by its end. One row per day.
    """
    base = root or work_dir(spark, "warehouse")
    days = [first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)]
    results = []
    for day in days:
        if day.weekday() < 5:
            as_of = dt.datetime.combine(day, dt.time(23), UTC)
            counts = daily_refresh(spark, inputs(spark, folder, as_of), base, settings.replace(as_of=as_of)).first()
            results.append((day, *counts))
    return literal_frame(spark, results, "run_date date, " + RESULT_DDL)


# Expected-result SQL (DuckDB, default settings) of one refresh over empty stores: the stores are
# CTEs named like the raw tables, so the check and mart SQL read them instead of the raw tables.
def _daily_refresh_sql() -> str:
    appended = (
        "SELECT sha256(symbol || '|' || CAST(epoch_us(\"timestamp\") AS VARCHAR)) AS id, symbol, price, volume, open_price, high_price, "
        "low_price, close_price, adjusted_close, timezone('UTC', \"timestamp\") AS \"timestamp\", source, "
        "TIMESTAMPTZ '2025-12-31 23:00:00+00' AS created_at, TIMESTAMPTZ '2025-12-31 23:00:00+00' AS updated_at FROM ("
        + I.INGEST_LAST_TRADES_SQL
        + ")"
    )
    loads = (
        "(SELECT COUNT(*) FROM (" + I.INGEST_LAST_TRADES_SQL + ")) AS prices_loaded, "
        "(SELECT COUNT(*) FROM (" + I.LOAD_HOLDINGS_SNAPSHOT_SQL + ")) AS holdings_loaded, "
        "(SELECT COUNT(*) FROM (" + I.LOAD_RECENT_TRANSACTIONS_SQL + ")) AS transactions_loaded"
    )
    stores = (
        "WITH raw_market_data AS (SELECT * FROM raw_market_data UNION ALL BY NAME " + appended + "), "
        "raw_portfolio_holdings AS (SELECT * EXCLUDE (cost_basis) FROM (" + I.LOAD_HOLDINGS_SNAPSHOT_SQL + ")), "
        "raw_transactions AS (SELECT * EXCLUDE (total_amount) FROM (" + I.LOAD_RECENT_TRANSACTIONS_SQL + ")) "
    )
    gate = "(" + stores + QJ.QUALITY_CHECK_RUN_SQL + ")"
    mart = "(" + stores + "SELECT COUNT(*) AS n FROM (" + V.PORTFOLIO_PERFORMANCE_SQL + "))"
    return (
        "SELECT CAST(l.prices_loaded AS BIGINT) AS prices_loaded, CAST(l.holdings_loaded AS BIGINT) AS holdings_loaded, "
        "CAST(l.transactions_loaded AS BIGINT) AS transactions_loaded, g.overall_score, g.gate_passed, "
        "CAST(CASE WHEN g.gate_passed THEN m.n ELSE 0 END AS BIGINT) AS mart_rows, "
        "CAST(l.prices_loaded + l.holdings_loaded + l.transactions_loaded AS BIGINT) AS records_processed "
        "FROM (SELECT " + loads + ") l, " + gate + " g, " + mart + " m"
    )


DAILY_REFRESH_SQL = _daily_refresh_sql()
