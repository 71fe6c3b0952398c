"""Valuation marts and row-level price, holdings and transaction views against DuckDB."""

from __future__ import annotations

import pytest

from folioflow.operators import holdings as H
from folioflow.operators import prices as P
from folioflow.operators import transactions as T
from folioflow.operators import valuation as V
from folioflow.plans import models, reports

from .oracle import assert_same, duck

CASES = [
    (reports.valid_prices_job, P.VALID_PRICES_SQL),
    (reports.price_flags_job, P.PRICE_FLAGS_SQL),
    (reports.latest_market_prices_job, P.LATEST_MARKET_PRICES_SQL),
    (reports.latest_fresh_prices_job, P.LATEST_FRESH_PRICES_SQL),
    (reports.daily_closes_job, P.DAILY_CLOSES_SQL),
    (reports.cost_basis_job, H.COST_BASIS_SQL),
    (reports.holding_flags_job, H.HOLDING_FLAGS_SQL),
    (reports.position_size_job, H.POSITION_SIZE_SQL),
    (reports.active_symbols_job, H.ACTIVE_SYMBOLS_SQL),
    (reports.total_amount_job, T.TOTAL_AMOUNT_SQL),
    (reports.net_flows_job, T.NET_FLOWS_SQL),
    (reports.transaction_flags_job, T.TRANSACTION_FLAGS_SQL),
    (reports.transaction_summary_job, T.TRANSACTION_SUMMARY_SQL),
    (models.portfolio_performance_job, V.PORTFOLIO_PERFORMANCE_SQL),
    (models.account_portfolio_performance_job, V.ACCOUNT_PORTFOLIO_PERFORMANCE_SQL),
    (models.portfolio_performance_simple_job, V.PORTFOLIO_PERFORMANCE_SIMPLE_SQL),
    (models.current_portfolio_summary_job, V.CURRENT_PORTFOLIO_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_oracle(spark, job, sql, folder):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), sql)


PLAN_CASES = [
    (models.stg_portfolio_holdings_job, models.STG_PORTFOLIO_HOLDINGS_SQL),
    (models.stg_transactions_job, models.STG_TRANSACTIONS_SQL),
    (models.stg_market_data_job, models.STG_MARKET_DATA_SQL),
    (reports.quality_history_job, reports.QUALITY_HISTORY_SQL),
    (reports.mean_quality_job, reports.MEAN_QUALITY_SQL),
    (reports.latest_quality_results_job, reports.LATEST_QUALITY_RESULTS_SQL),
    (reports.quality_report_job, reports.QUALITY_REPORT_SQL),
    (reports.portfolio_totals_job, reports.PORTFOLIO_TOTALS_SQL),
    (reports.portfolio_kpis_job, reports.PORTFOLIO_KPIS_SQL),
    (reports.sector_allocation_job, reports.SECTOR_ALLOCATION_SQL),
    (reports.positions_by_return_job, reports.POSITIONS_BY_RETURN_SQL),
    (reports.last_update_job, reports.LAST_UPDATE_SQL),
    (reports.time_weighted_return_job, reports.TIME_WEIGHTED_RETURN_SQL),
    (reports.portfolio_daily_returns_job, reports.PORTFOLIO_DAILY_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", PLAN_CASES, ids=[c[0].__name__ for c in PLAN_CASES])
def test_plans_match_oracle(spark, job, sql):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same(job(spark, path), duck(path), sql, rel=1e-7)


def test_mart_plan_has_no_python_and_pushes_filters(spark, data_dir):
    df = models.portfolio_performance_view(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    text = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThan(shares,0E-8), GreaterThan(avg_cost,0.0000)" in text
    quotes = reports.latest_fresh_prices_job(spark, data_dir)
    text = quotes._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "LessThanOrEqual(timestamp,2025-12-31 23:00:00.0), GreaterThan(price,0.0100), LessThan(price,50000.0000)" in text


def test_latest_fresh_prices_prunes_before_shuffle(spark, data_dir):
    df = reports.latest_fresh_prices_job(spark, data_dir)
    text = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert "WindowGroupLimit" in text and "Partial" in text
