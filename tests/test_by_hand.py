"""Small inputs made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from folioflow.functions.exprs import ratio_to_tenths
from folioflow.operators import expectations as E
from folioflow.operators import holdings as H
from folioflow.operators import transactions as T
from folioflow.plans import quality, reports
from folioflow.schemas import schema
from folioflow.session import work_dir


def _table(spark, name, rows):
    names = schema(name).names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema(name))


def _trade(id_, day, action, shares, price, fees=None, symbol="ABC", account="A"):
    return {"transaction_id": id_, "account_id": account, "transaction_date": dt.date.fromisoformat(day), "symbol": symbol, "action": action,
            "shares": D(shares), "price": D(price), "fees": None if fees is None else D(fees), "created_at": dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)}


def _trades(spark):
    return _table(spark, "raw_transactions", [
        _trade("1", "2025-12-02", "BUY", "10", "2.5", "1"),
        _trade("2", "2025-12-03", "SELL", "4", "3", "0.5"),
        _trade("3", "2025-12-04", "TRANSFER_IN", "1.005", "1", "0"),
        _trade("4", "2025-12-05", "DIVIDEND", "6", "0.1"),
        _trade("5", "2026-01-05", "BUY", "0", "7"),
    ])


def test_totals_and_flows(spark):
    trades = _trades(spark)
    totals = {r.transaction_id: r.total_amount for r in T.total_amount(trades).collect()}
    assert totals == {"1": D("26.00"), "2": D("11.50"), "3": D("1.01"), "4": D("0.60"), "5": None}
    flows = {r.transaction_id: (r.net_amount, r.net_shares) for r in T.net_flows(trades).collect()}
    assert flows == {"1": (D(26), D(10)), "2": (D("11.5"), D(-4)), "3": (0, 0), "4": (0, 0), "5": (0, 0)}


def test_transaction_flags_and_summary(spark):
    trades = _trades(spark)
    flags = {r.transaction_id: (r.is_valid_action, r.is_valid_date, r.is_valid_amounts) for r in T.transaction_flags(trades).collect()}
    assert flags == {"1": (True, True, True), "2": (True, True, True), "4": (True, True, True), "5": (True, False, False)}
    buys = T.transaction_summary(trades).where("action = 'BUY'").first()
    assert (buys.total_shares, buys.avg_price, buys.transaction_count, buys.last_transaction) == (D(10), 4.75, 2, dt.date(2026, 1, 5))


def test_ratio_ties_are_decided_exactly(spark):
    # 12.25 % is a tie and goes to the even digit; a little more than it is not.
    rows = [("12.25", "100"), ("12.25000005", "100"), ("12.35", "100"), ("-12.25", "100"), ("-12.26", "100"), ("1", "0")]
    df = spark.createDataFrame([(D(a), D(b)) for a, b in rows], "n decimal(32,12), d decimal(38,12)")
    assert [r[0] for r in df.select(ratio_to_tenths(F.col("n"), F.col("d"))).collect()] == [12.2, 12.3, 12.4, -12.2, -12.3, 0.0]


def test_splits_multiply_the_shares_before_them(spark):
    trades = _table(spark, "raw_transactions", [
        _trade("1", "2025-01-02", "BUY", "10", "5"),
        _trade("1", "2025-01-02", "BUY", "10", "5"),  # an exact repeat
        _trade("2", "2025-03-03", "BUY", "1", "5"),  # the day of the split: after it
        _trade("3", "2025-03-03", "SPLIT", "10", "1.5"),
        _trade("4", "2025-04-01", "SELL", "6", "5"),
        _trade("5", "2025-04-01", "BUY", "2.00000001", "5", symbol="SOLD"),
        _trade("6", "2026-02-01", "BUY", "9", "5"),  # after today
    ])
    made = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    owned = _table(spark, "raw_portfolio_holdings", [
        {"id": s, "account_id": "A", "symbol": s, "shares": D(n), "avg_cost": D(1), "updated_at": made, "created_at": made} for s, n in (("ABC", 10), ("NEW", 3))
    ])
    got = {r.symbol: (r.held_shares, r.traded_shares, r.difference, r.status) for r in H.reconcile_holdings(owned, trades).collect()}
    assert got == {"ABC": (10, 10, 0, "balanced"), "NEW": (3, 0, 3, "no transactions"), "SOLD": (0, D("2.00000001"), D("-2.00000001"), "not held")}


def test_source_faults_are_counted_and_stored(spark):
    at = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    price = {"timestamp": at, "created_at": at, "price": D(5)}
    prices = _table(spark, "raw_market_data", [
        {**price, "id": "1", "symbol": "ABC"}, {**price, "id": "1", "symbol": "abc"}, {**price, "id": "2", "symbol": "TOOLONG", "price": D(-1)},
    ])
    tables = {"raw_market_data": prices, "raw_portfolio_holdings": _table(spark, "raw_portfolio_holdings", []), "raw_transactions": _trades(spark)}
    formats = {r[0]: r.asDict() for r in E.symbol_format_violations(tables).collect()}
    assert 2 in formats["raw_market_data"].values()
    ids = [r.asDict() for r in E.duplicate_keys({**tables, "data_quality_checks": _table(spark, "data_quality_checks", [])}).collect()]
    assert any(r["table_name"] == "raw_market_data" and 1 in r.values() and 2 in r.values() for r in ids)
    ranges = [r.asDict() for r in E.range_violations(tables).collect()]
    assert any(r["table_name"] == "raw_market_data" and 1 in r.values() for r in ranges)
    stored = quality.store_failures({**tables, "data_quality_checks": _table(spark, "data_quality_checks", [])}, work_dir(spark, "faults"))
    assert [(r.failing_value, r.rows) for r in stored.where("table_name = 'raw_market_data' and test_name = 'unique'").collect()] == [("1", 2)]


def test_health_of_tasks(spark):
    run = lambda id_, hour, status, minutes, task="t": {"id": id_, "dag_id": "d", "run_id": "r", "task_id": task, "status": status,
        "start_time": dt.datetime(2025, 12, 1, hour), "end_time": None if minutes is None else dt.datetime(2025, 12, 1, hour, minutes)}
    runs = _table(spark, "job_runs", [
        run(1, 1, "FAILED", 1), run(2, 2, "SUCCESS", 3), run(3, 3, "SUCCESS", None), run(4, 4, "FAILED", 1), run(5, 4, "SKIPPED", 0), run(6, 1, "FAILED", 1, None),
    ])
    got = {r.task_id: tuple(r)[2:] for r in reports.refresh_health(runs).collect()}
    assert got["t"] == (5, 2, 2, 1, D("50.00"), "SKIPPED", dt.datetime(2025, 12, 1, 3), 1, 180.0)
    assert got[None] == (1, 0, 1, 0, D("0.00"), "FAILED", None, 1, None)


def test_price_history_takes_values_as_values(spark, data_dir):
    assert reports.price_history_job(spark, data_dir, symbol="QXT").count() > 0
    assert reports.price_history_job(spark, data_dir, symbol="' OR '1' = '1").count() == 0
