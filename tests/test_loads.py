"""Loads, stores and the refresh: reruns add nothing, quarantines keep every row."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from folioflow import storage
from folioflow.plans import ingest as I
from folioflow.plans import quality as QJ
from folioflow.plans import refresh as RF
from folioflow.sources.tables import Tables
from folioflow.storage import KeyedStore, current_table, replace_table


def _fresh(scratch_dir, name):
    from folioflow.session import work_dir
    from pyspark.sql import SparkSession

    return work_dir(SparkSession.getActiveSession(), name)


def test_ingest_rerun_appends_nothing(spark, data_dir, scratch_dir):
    t = Tables(spark, data_dir)
    store = I.price_store(spark, t.market, os.path.join(_fresh(scratch_dir, "prices"), "log"))
    first = I.ingest_last_trades(t.landed, t.holdings, store).count()
    again = I.ingest_last_trades(t.landed, t.holdings, store).count()
    assert first > 0 and again == 0
    keys = store.read().groupBy("symbol", "timestamp").count()
    base = t.market.groupBy("symbol", "timestamp").count()
    assert keys.count() == base.count() + first


def test_append_new_keys_is_idempotent_and_earliest_wins(spark, data_dir, scratch_dir):
    out = I.append_new_keys_job(spark, data_dir)
    rows = out.collect()
    assert len(rows) == len({(r.symbol, r.timestamp) for r in rows})
    market = Tables(spark, data_dir).market
    cut = F.timestamp_micros(F.lit(1767052800000000))  # 2025-12-30 00:00 UTC
    batch = market.where(F.col("created_at") >= cut)
    earliest = batch.groupBy("symbol", "timestamp").agg(F.min(F.struct("created_at", "id")).alias("m")).select("symbol", "timestamp", F.col("m.id").alias("id"))
    store_keys = market.where(F.col("created_at") < cut).select("symbol", "timestamp").distinct()
    want = earliest.join(store_keys, ["symbol", "timestamp"], "left_anti")
    assert sorted(r.id for r in rows) == sorted(r.id for r in want.collect())


def test_indicators_keep_first_publication(spark, data_dir, scratch_dir):
    rows = Tables(spark, data_dir).raw_economic_indicators
    store = KeyedStore(spark, _fresh(scratch_dir, "ind"), rows.columns, ["indicator_name", "indicator_date"])
    first = I.append_new_keys(rows, store, ["created_at", "id"])
    assert first.count() == rows.select("indicator_name", "indicator_date").distinct().count()
    assert I.append_new_keys(rows, store, ["created_at", "id"]).count() == 0


def test_holdings_snapshot_partition_of_rows(spark, odd_dir, scratch_dir):
    root = _fresh(scratch_dir, "hold")
    batch = Tables(spark, odd_dir).holdings
    kept = I.load_holdings_snapshot(batch, os.path.join(root, "snap"), os.path.join(root, "q"))
    q = current_table(spark, os.path.join(root, "q"))
    assert q.count() == batch.count()
    assert kept.count() == q.where("status = 'kept'").count()
    assert kept.groupBy("account_id", "symbol").count().where("count > 1").count() == 0


def test_recent_transactions_rerun(spark, odd_dir, scratch_dir):
    root = _fresh(scratch_dir, "tx")
    store = I.transaction_store(spark, os.path.join(root, "store"))
    tx = Tables(spark, odd_dir).transactions
    first = I.load_recent_transactions(tx, store, os.path.join(root, "q1"))
    n = first.count()
    assert n > 0 and first.select("transaction_id").distinct().count() == n
    assert I.load_recent_transactions(tx, store, os.path.join(root, "q2")).count() == 0


def test_daily_refresh_rerun(spark, data_dir, scratch_dir):
    root = _fresh(scratch_dir, "wh")
    first = RF.daily_refresh(spark, RF.inputs(spark, data_dir), root).collect()[0]
    again = RF.daily_refresh(spark, RF.inputs(spark, data_dir), root).collect()[0]
    assert first.prices_loaded > 0 and first.transactions_loaded > 0
    assert again.prices_loaded == 0 and again.transactions_loaded == 0
    assert first.records_processed == first.prices_loaded + first.holdings_loaded + first.transactions_loaded
    assert spark.read.parquet(os.path.join(root, "quality_history")).count() == 5
    assert spark.read.parquet(os.path.join(root, "run_log")).count() == 1
    if first.gate_passed:
        assert first.mart_rows == current_table(spark, os.path.join(root, "portfolio_performance")).count()


def test_quality_log_rerun(spark, data_dir, scratch_dir):
    store = QJ.quality_history_store(spark, _fresh(scratch_dir, "qh"))
    checks = QJ.run_all_checks_job(spark, data_dir)
    assert QJ.log_quality_results(checks, store).count() == 5
    assert QJ.log_quality_results(checks, store).count() == 0


def test_defaults_fill_only_absent_columns(spark, odd_dir):
    t = Tables(spark, odd_dir)
    tx = t.transactions
    assert sorted(map(repr, I.apply_defaults(tx).collect())) == sorted(map(repr, tx.collect()))
    trimmed = I.apply_defaults(tx.drop("fees", "currency", "source", "created_at"))
    assert trimmed.columns == tx.columns
    assert trimmed.where("fees = 0 AND currency = 'USD' AND source = 'alpaca'").count() == tx.count()
    holdings = I.apply_defaults(t.holdings.drop("id", "asset_class"), table="raw_portfolio_holdings")
    assert holdings.columns == t.holdings.columns and holdings.where("asset_class = 'equity'").count() == t.holdings.count()


def test_refresh_stops_before_models_when_gate_fails(spark, odd_dir):
    import datetime as dt

    from folioflow import Settings
    from folioflow.storage import exists

    # A valuation instant long after the data: nothing is fresh or recent, so the gate closes.
    late = Settings(as_of=dt.datetime(2027, 6, 1, tzinfo=dt.timezone.utc))
    root = _fresh(None, "wh-late")
    out = RF.daily_refresh(spark, RF.inputs(spark, odd_dir), root, late).collect()[0]
    assert not out.gate_passed and out.mart_rows == 0 and out.overall_score < 60
    assert not exists(spark, os.path.join(root, "portfolio_performance"))
    assert spark.read.parquet(os.path.join(root, "run_log")).count() == 1


def test_second_load_with_the_same_root_appends_nothing(spark, data_dir):
    for job in (I.ingest_last_trades_job, I.load_recent_transactions_job, I.append_new_keys_job, I.append_new_indicators_job, I.record_run_audit_job, QJ.log_quality_results_job):
        root = _fresh(None, "kept")
        assert job(spark, data_dir, root=root).count() > 0, job.__name__
        assert job(spark, data_dir, root=root).count() == 0, job.__name__
    for job in (I.backfill_daily_bars_job, I.load_holdings_snapshot_job, I.load_company_profiles_job, I.write_time_partitioned_job):
        root = _fresh(None, "kept")
        first = sorted(map(repr, job(spark, data_dir, root=root).collect()))
        assert sorted(map(repr, job(spark, data_dir, root=root).collect())) == first, job.__name__


def test_a_write_that_fails_halfway_leaves_the_old_table(spark):
    import pytest

    path = _fresh(None, "replaced")
    replace_table(spark.range(5), path)
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, path)
    assert current_table(spark, path).count() == 5
    replace_table(spark.range(7), path)
    assert current_table(spark, path).count() == 7


def test_repaired_store_keeps_every_row_once(spark):
    from folioflow.schemas import schema

    # Prices made up for the test: one key with a replay repeated in every column and a correction.
    names = schema("raw_market_data").names
    empty = dict.fromkeys(names)
    at = dt.datetime(2025, 12, 30, 15, tzinfo=dt.timezone.utc)
    late = at + dt.timedelta(hours=1)
    made = [("a", "X", 10, at, at), ("a", "X", 10, at, at), ("b", "X", 11, at, late), ("c", "Y", 5, at, at), ("d", "X", 12, late, late)]
    rows = [tuple({**empty, "id": i, "symbol": s, "price": Decimal(p), "timestamp": t, "created_at": c}[n] for n in names) for i, s, p, t, c in made]
    root = _fresh(None, "repair")
    cleaned = I.repair_price_store(spark.createDataFrame(rows, schema("raw_market_data")), root)
    assert sorted((r.id, r.copies, r.price_conflict) for r in cleaned.collect()) == [("b", 3, True), ("c", 1, False), ("d", 1, False)]
    assert [r.id for r in current_table(spark, os.path.join(root, "set_aside")).collect()] == ["a", "a"]
    assert I.repair_price_store(cleaned, root).count() == 3
    assert current_table(spark, os.path.join(root, "set_aside")).count() == 0


def test_keys_that_grow_with_the_tables_are_not_broadcast(spark, data_dir, monkeypatch):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan(I.marked_holdings(Tables(spark, data_dir).holdings))
    batch, known = spark.range(5).withColumn("n", F.lit(1)), spark.range(3, 9)
    few = storage.unseen(batch, known, ["id"])
    monkeypatch.setattr(storage, "FEW_KEYS", 4)
    many = storage.unseen(batch, known, ["id"])
    assert "Broadcast" in plan(few) and "Broadcast" not in plan(many)
    assert sorted(few.collect()) == sorted(many.collect()) == [(0, 1), (1, 1), (2, 1)]
