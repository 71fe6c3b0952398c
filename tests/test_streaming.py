"""Streaming jobs: the final result equals the batch result whatever the batching,
and a stop and restart neither loses nor repeats rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from folioflow.operators import prices as P
from folioflow.operators import returns as R
from folioflow.plans import ingest, reports
from folioflow.session import work_dir
from folioflow.sources.tables import Tables
from folioflow.streaming import prices as SP
from folioflow.streaming import silence as SS
from folioflow.streaming import values as SV

from .oracle import assert_same, duck


def _split(df, folder, table, parts):
    """Write ``df`` as ``parts`` files of ``table`` in ``folder`` (the arrival order)."""
    bucketed = df.withColumn("_part", F.abs(F.hash("*")) % parts)
    for i in range(parts):
        bucketed.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"_{table}_{i}")
        )
    return [os.path.join(folder, f"_{table}_{i}") for i in range(parts)]


def _stage(spark, paths, landing, table, upto):
    """Expose the first ``upto`` parts in the landing folder, as files of the table."""
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(landing, f"{table}-{i:03d}.parquet")
        if not os.path.exists(target):
            spark.read.parquet(p).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"_tmp{i}"))
            src = [f for f in os.listdir(os.path.join(landing, f"_tmp{i}")) if f.endswith(".parquet")][0]
            os.rename(os.path.join(landing, f"_tmp{i}", src), target)


def test_latest_fresh_prices_stream_with_restart(spark, odd_dir):
    market = Tables(spark, odd_dir).market
    scratch = work_dir(spark, "stream-latest")
    parts = _split(market, os.path.join(scratch, "parts"), "raw_market_data", 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing, exist_ok=True)
    root = os.path.join(scratch, "job")
    _stage(spark, parts, landing, "raw_market_data", 2)
    SP.run_latest_fresh_prices(spark, SP.file_stream(spark, landing, "raw_market_data"), root).count()
    _stage(spark, parts, landing, "raw_market_data", 4)
    final = SP.run_latest_fresh_prices(spark, SP.file_stream(spark, landing, "raw_market_data"), root)
    want = reports.latest_fresh_prices_job(spark, odd_dir)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0


def test_price_ingest_stream_with_restart(spark, odd_dir):
    t = Tables(spark, odd_dir)
    scratch = work_dir(spark, "stream-ingest")
    parts = _split(t.landed, os.path.join(scratch, "parts"), "landed_responses", 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing, exist_ok=True)
    root = os.path.join(scratch, "job")
    _stage(spark, parts, landing, "landed_responses", 1)
    SP.run_price_ingest(spark, SP.file_stream(spark, landing, "landed_responses"), ingest.price_store(spark, t.market, root), root).count()
    _stage(spark, parts, landing, "landed_responses", 3)
    resumed = SP.run_price_ingest(spark, SP.file_stream(spark, landing, "landed_responses"), ingest.price_store(spark, t.market, root), root)
    once_root = os.path.join(scratch, "once")
    once = SP.run_price_ingest(spark, SP.file_stream(spark, landing, "landed_responses"), ingest.price_store(spark, t.market, once_root), once_root)
    assert resumed.count() == resumed.select("symbol", "timestamp").distinct().count()
    assert resumed.exceptAll(once).count() == 0 and once.exceptAll(resumed).count() == 0


def test_live_values_equal_a_rebuild_after_every_arrival(spark, odd_dir):
    """Prices arrive in several runs; after each one the values are those of the store as it stands, and at the end those of the SQL."""
    t, scratch = Tables(spark, odd_dir), work_dir(spark, "live-values")
    parts = _split(t.landed, os.path.join(scratch, "parts"), "landed_responses", 3)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    os.makedirs(landing)
    ingest.repair_price_store(t.market, root)
    for arrived in (1, 3):
        _stage(spark, parts, landing, "landed_responses", arrived)
        store = ingest.price_store(spark, t.market, root)
        live = SV.run_live_values(spark, SP.file_stream(spark, landing, "landed_responses", files_per_trigger=1), t.holdings, store, root)
        closes = P.daily_closes(store.read()).alias("c")
        held = live.select("account_id", "value_date").join(R.account_positions(t.holdings), "account_id").alias("h")
        dated = held.join(closes, (F.col("c.symbol") == F.col("h.symbol")) & (F.col("trade_date") <= F.col("value_date")), "left")
        latest = dated.groupBy("account_id", "value_date", "h.symbol", "shares").agg(F.max_by("close", "trade_date").alias("close"))
        rebuilt = latest.groupBy("account_id", "value_date").agg(F.count("close").alias("priced"), F.coalesce(F.sum(F.col("shares").cast("decimal(20,8)") * F.col("close").cast("decimal(9,4)")), F.lit(0)).cast("double").alias("value"))
        assert {tuple(r) for r in live.select("account_id", "value_date", "priced_positions", "total_value").collect()} == {tuple(r) for r in rebuilt.collect()}
    assert_same(live, duck(odd_dir), SV.LIVE_ACCOUNT_VALUES_SQL)


def test_streamed_and_repaired_prices_reach_other_jobs(spark, odd_dir):
    """One store: what the stream appended is still there after a repair, and a load neither repeats nor loses it."""
    root, market = work_dir(spark, "one-store"), Tables(spark, odd_dir).market
    streamed = SP.stream_price_ingest_job(spark, odd_dir, root=root)
    keys = {tuple(r) for r in streamed.select("symbol", "timestamp").collect()}
    assert keys and ingest.ingest_last_trades_job(spark, odd_dir, root=root).join(streamed, ["symbol", "timestamp"]).isEmpty()
    repaired = ingest.repair_price_store_job(spark, odd_dir, root=root)
    assert keys <= {tuple(r) for r in repaired.select("symbol", "timestamp").collect()}
    assert ingest.price_store(spark, market, root).read().count() == repaired.count()


def test_a_stream_reads_exactly_its_table(spark, tmp_path, odd_dir):
    rows = Tables(spark, odd_dir).market
    for name in ("raw_market_data", "raw_market_data_archive"):
        rows.limit(50).write.parquet(f"{tmp_path}/{name}.parquet")
    files = SP.file_stream(spark, str(tmp_path), "raw_market_data")
    assert SP.run_hourly_bars(spark, files, str(tmp_path / "job")).agg(F.sum("prices")).first()[0] <= 50


def test_silences_match_sql_and_are_raised_once(spark, odd_dir, data_dir):
    assert_same(SS.stream_silence_alerts_job(spark, data_dir), duck(data_dir), SS.STREAM_SILENCE_ALERTS_SQL)
    market, scratch = Tables(spark, odd_dir).market, work_dir(spark, "silence")
    parts = _split(market, os.path.join(scratch, "parts"), "raw_market_data", 3)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    os.makedirs(landing)
    for arrived in (1, 3):  # the parts are random, so later ones fill silences of the first
        _stage(spark, parts, landing, "raw_market_data", arrived)
        alerts = SS.run_silence_alerts(spark, SP.file_stream(spark, landing, "raw_market_data", files_per_trigger=1), root)
    assert_same(alerts, duck(odd_dir), SS.STREAM_SILENCE_ALERTS_SQL)
    notices = spark.read.parquet(os.path.join(root, "notices")).groupBy("symbol", "last_price_at", "alert_at").agg(F.sum(F.when(F.col("notice") == "raised", 1).otherwise(-1)).alias("standing"))
    assert notices.where("standing not in (0, 1)").isEmpty() and notices.where("standing = 1").count() == alerts.count()
