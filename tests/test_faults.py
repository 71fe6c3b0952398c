"""Inputs that once lost, changed or stopped something. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from folioflow import Settings, schemas
from folioflow.operators import expectations as E
from folioflow.operators import quality as Q
from folioflow.plans import quality, reports
from folioflow.session import work_dir
from folioflow.sources import csv, landed
from folioflow.sources.tables import Tables
from folioflow.streaming import prices as streaming

from .oracle import assert_same, duck


def same(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_stream_reads_folder_tables_and_keeps_later_rows(spark, odd_dir):
    folder = work_dir(spark, "folder-tables")
    Tables(spark, odd_dir).market.repartition(3).write.parquet(os.path.join(folder, "raw_market_data.parquet"))
    root = work_dir(spark, "stream")
    first = streaming.stream_latest_fresh_prices_job(spark, folder, root=root)
    assert first.count() > 0 and same(first, reports.latest_fresh_prices_job(spark, odd_dir))
    later = Settings(as_of=Settings().as_of + dt.timedelta(days=2))
    resumed = streaming.stream_latest_fresh_prices_job(spark, folder, later, root)
    # No file is new, so the last state is all there is to read.
    assert resumed.select("symbol").exceptAll(reports.latest_fresh_prices_job(spark, odd_dir, later).select("symbol")).count() == 0
    assert resumed.count() > 0


def test_a_missing_column_fails_only_the_checks_that_read_it(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = {r.check_name: r for r in Q.run_all_checks(t.market.drop("price"), t.holdings, t.transactions).collect()}
    assert "price" in rows["price_validity"].error and not rows["price_validity"].passed
    assert rows["portfolio_consistency"].error is None and rows["transaction_integrity"].error is None


def test_numbers_are_rounded_once_and_huge_times_stop_nothing(spark):
    def body(price, size, time):
        return f'{{"status": "OK", "results": {{"T": "XYZ", "p": {price}, "s": {size}, "t": {time}}}}}'

    now = dt.datetime(2025, 1, 1)
    bodies = [body("10.123449999999999", "99.99999999", "1735689600000000000"), body("1", "1", "1e25")]
    rows = [(i, "last_trade", "XYZ", now.date(), now, b) for i, b in enumerate(bodies)]
    got = {r.response_id: r for r in landed.parse_last_trades(spark.createDataFrame(rows, schemas.schema("landed_responses"))).collect()}
    assert (got[0].price, got[0].volume) == (Decimal("10.1234"), 99)
    assert 1 not in got or got[1].timestamp is None


def test_csv_keeps_empty_texts_and_line_breaks_and_checks_every_header(spark):
    folder = work_dir(spark, "csv")
    os.makedirs(folder)
    head = "symbol,action,shares,price,transaction_date,notes\n"
    with open(os.path.join(folder, "a.csv"), "w") as file:
        file.write(head + 'XYZ,BUY,1,2,2025-01-02,""\nXYZ,BUY,1,2,2025-01-02,"two\nlines"\nXYZ,BUY,1,2,2025-01-02,\n')
    assert sorted(str(r.notes) for r in csv.read_transactions_csv(spark, folder).collect()) == ["", "None", "two\nlines"]
    with open(os.path.join(folder, "b.csv"), "w") as file:
        file.write("symbol,action,price,shares,transaction_date,notes\nXYZ,BUY,1,2,2025-01-02,x\n")
    with pytest.raises(Exception):
        csv.read_transactions_csv(spark, folder).collect()


def test_source_tests_store_their_failing_rows(spark, odd_dir):
    root = work_dir(spark, "failures")
    results = quality.run_source_tests_job(spark, odd_dir, root=root)
    assert results.where("failures > 0").count() > 0
    assert spark.read.parquet(root).count() > 0
    assert_same(results, duck(odd_dir), quality.RUN_SOURCE_TESTS_SQL)


def test_source_tests_without_failures_all_pass(spark, odd_dir):
    tables = {name: rows.limit(0) for name, rows in quality._tables(spark, odd_dir).items()}
    results = E.source_test_results(quality.store_failures(tables, work_dir(spark, "failures"))).collect()
    assert len(results) == len(E.SOURCE_TESTS)
    assert {(r.failures, r.status) for r in results} == {(0, "pass")}


def test_time_filters_reach_the_scan(spark, data_dir):
    plan = Q.market_stats(Tables(spark, data_dir).market).select(F.col("fresh_rows"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan
