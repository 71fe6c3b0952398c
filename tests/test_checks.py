"""Scored checks, constraints and suites on rows made up for each boundary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from folioflow.operators import constraints as C
from folioflow.operators import quality as Q
from folioflow.operators import suites as S
from folioflow import schemas

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 12, 31, 23, 0, tzinfo=UTC)


def _market(spark, rows):
    full = []
    for i, (sym, price, ts) in enumerate(rows):
        full.append((f"m{i}", sym, Decimal(price), 10, None, None, None, None, None, ts, "src", ts, None))
    return spark.createDataFrame(full, schemas.schema("raw_market_data"))


def _empty(spark, table):
    return spark.createDataFrame([], schemas.schema(table))


def test_empty_tables_fail_checks_and_gate(spark):
    checks = Q.run_all_checks(_empty(spark, "raw_market_data"), _empty(spark, "raw_portfolio_holdings"), _empty(spark, "raw_transactions"))
    rows = {r.check_name: r for r in checks.collect()}
    for name in ("market_data_freshness", "price_validity", "portfolio_consistency", "transaction_integrity"):
        assert rows[name].accuracy == 0.0 and not rows[name].passed
    assert abs(rows["data_completeness"].accuracy - 100 / 3) < 1e-12 and not rows["data_completeness"].passed
    summary = Q.quality_summary(checks).collect()[0]
    assert summary.passed_checks == 0 and not summary.gate_passed


def test_price_bounds_and_freshness(spark):
    # Prices made up for the test at the exact bounds of the validity check.
    recent = AS_OF - dt.timedelta(hours=1)
    stale = dt.datetime(2025, 12, 30, 1, 0, tzinfo=UTC)  # inside the 2-day base, older than 24 h
    market = _market(spark, [("A", "0.01", recent), ("B", "50000", recent), ("C", "0.0049", recent), ("D", "100", stale)])
    stats = Q.market_stats(market)
    fresh = Q.freshness_check(stats).collect()[0]
    assert fresh.total_records == 4 and fresh.details["fresh_records"] == 3.0 and not fresh.passed
    validity = Q.price_validity_check(stats).collect()[0]
    assert validity.details["valid_records"] == 3.0 and validity.accuracy == 75.0


def test_gate_passes_with_three_of_five(spark):
    rows = [(n, n in ("a", "b", "c"), 0.0, 0, {}, None) for n in "abcde"]
    checks = spark.createDataFrame(rows, Q.RUN_DDL)
    s = Q.quality_summary(checks).collect()[0]
    assert s.overall_score == 60.0 and s.gate_passed


def test_constraint_names_sorted_and_null_checks_pass(spark):
    # A made-up price row breaking several rules, and one whose NULL volume passes.
    ts = AS_OF + dt.timedelta(days=1)
    rows = [
        ("x1", "WAYTOOLONGSYMBOLNAME123", Decimal("-5"), -1, None, None, None, None, None, ts, None, ts, None),
        ("x2", "OK", Decimal("10"), None, None, None, None, None, None, AS_OF, "s", AS_OF, None),
    ]
    df = spark.createDataFrame(rows, schemas.schema("raw_market_data"))
    got = {r.id: r for r in C.check_rows(df, C.price_rules()).collect()}
    assert got["x1"].failed_rules == sorted(
        ["symbol_length", "price_positive", "price_range", "volume_nonnegative", "timestamp_not_future", "source_not_null"]
    )
    assert got["x2"].accepted and got["x2"].failed_rules == []


def test_suite_counts(spark):
    market = _market(spark, [("AAA", "10", AS_OF), ("bad", "200000", AS_OF)])
    holdings = _empty(spark, "raw_portfolio_holdings")
    tx = _empty(spark, "raw_transactions")
    audit = {r.expectation_suite_name: r for r in S.suite_audit(market, holdings, tx).collect()}
    prices = audit["raw_market_data_suite"]
    assert prices.evaluated_expectations == 6 and prices.successful_expectations == 5
    assert prices.success_percent == Decimal("83.33")
    between = [e for e in prices.expectation_results if e.expectation_type == "expect_column_values_to_be_between"][0]
    assert between.unexpected_count == 1 and not between.success
    hold = audit["raw_portfolio_holdings_suite"]
    assert not hold.success and hold.expectation_results[0].unexpected_count == 0


def test_text_times_count_as_parseable_in_each_known_format(spark):
    # Times made up for the test: the first six can be read, the last four cannot; a NULL is not judged.
    good = ["2025-01-02", "2025-01-02 03:04:05", "2025-01-02T03:04:05", "2025-01-02 03:04:05+01:00", "2025-01-02T03:04:05.123456Z", "2024-02-29"]
    bad = ["yesterday", "2025-13-01", "2025-02-30", ""]
    suite = S.Suite("times", "times", (S.Rule("expect_column_values_to_be_dateutil_parseable", "at"),))

    def unexpected(texts):
        batch = spark.createDataFrame([(t,) for t in texts], "at string")
        return S.suite_results(suite, batch).first().expectation_results[0]

    assert unexpected([*good, None]).success
    assert unexpected([*good, *bad, None]).unexpected_count == len(bad)


def test_schema_conformance_reports_drift(spark, odd_dir):
    from folioflow.operators import expectations as E
    from folioflow.sources.tables import read_file_schema
    from pyspark.sql.types import StructType

    actual = {t: read_file_schema(spark, odd_dir, t) for t in schemas.TABLE_COLUMNS}
    rows = E.schema_conformance(actual)
    assert all(r[4] for r in rows) and len(rows) == sum(len(c) for c in schemas.TABLE_COLUMNS.values())
    # A made-up drifted schema: price stored as double, volume missing.
    drifted = dict(actual)
    drifted["raw_market_data"] = StructType.fromDDL("id string, symbol string, price double, timestamp timestamp")
    bad = {(r[0], r[1]): r for r in E.schema_conformance(drifted) if not r[4]}
    assert bad[("raw_market_data", "price")][3] == "double"
    assert bad[("raw_market_data", "volume")][3] is None


def test_quality_log_rows(spark, data_dir):
    from folioflow.plans import quality as QJ

    checks = spark.createDataFrame(
        [("market_data_freshness", True, 98.765, 10, {}, None), ("mystery_check", False, 0.0, 0, {}, "boom")],
        Q.RUN_DDL,
    )
    rows = {r.check_name: r for r in QJ.history_rows(checks).collect()}
    assert rows["market_data_freshness"].table_name == "raw_market_data"
    assert rows["market_data_freshness"].accuracy_percentage == Decimal("98.77")
    assert rows["mystery_check"].table_name == "unknown" and rows["mystery_check"].error_details == "boom"
    assert rows["mystery_check"].check_timestamp == dt.datetime(2025, 12, 31, 23, 0)
    assert len({r.id for r in rows.values()}) == 2


def test_failing_check_becomes_error_row(spark):
    holdings = _empty(spark, "raw_portfolio_holdings")
    tx = _empty(spark, "raw_transactions")
    # A price table whose price column cannot be read as a number (made up for the test).
    broken = spark.createDataFrame([("m1", "AAA", "not-a-price")], "id string, symbol string, price string").selectExpr(
        "id", "symbol", "CAST(price AS DECIMAL(19,4)) AS price", "TIMESTAMP '2025-12-31 20:00:00' AS timestamp"
    )
    rows = {r.check_name: r for r in Q.run_all_checks(broken, holdings, tx).collect()}
    assert rows["market_data_freshness"].error is not None and not rows["market_data_freshness"].passed
    assert rows["market_data_freshness"].accuracy == 0.0 and rows["market_data_freshness"].details == {}
    assert rows["portfolio_consistency"].error is None
