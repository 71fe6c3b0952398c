"""Reports on account history, trades, risk and missing prices against SQL, plain solvers and hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from decimal import Decimal

import numpy as np
import pytest

from folioflow.config import DEFAULT, UTC
from folioflow.operators import accounts, drift, drilldown, gaps, holdings, invested, returns, splits, trades
from folioflow.operators.transactions import counted_rows
from folioflow.plans import reports
from folioflow.schemas import schema
from folioflow.session import work_dir
from folioflow.sources.tables import Tables

from .oracle import assert_same, duck, duck_rows

REPORTS = {
    reports.trades_against_market_job: trades.TRADES_AGAINST_MARKET_SQL,
    reports.holdings_history_job: splits.HOLDINGS_HISTORY_SQL,
    reports.restated_account_values_job: accounts.RESTATED_ACCOUNT_VALUES_SQL,
    reports.risk_contributions_job: reports.RISK_CONTRIBUTIONS_SQL,
    reports.indicator_sensitivity_job: reports.INDICATOR_SENSITIVITY_SQL,
    reports.missing_price_days_job: gaps.MISSING_PRICE_DAYS_SQL,
    reports.portfolio_drilldown_job: drilldown.PORTFOLIO_DRILLDOWN_SQL,
}


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), REPORTS[job], rel=1e-7)


def transactions(spark, **accounts_):
    """Made-up transactions per account: day of 2025, action, shares, price."""
    names = schema("raw_transactions").names
    rows = [
        {"transaction_id": f"{account}{i}", "account_id": account, "transaction_date": dt.date(2025, 1, 1) + dt.timedelta(days=day), "symbol": "X", "action": action,
         "shares": Decimal(shares), "price": Decimal(price), "created_at": dt.datetime(2025, 12, 1, tzinfo=UTC)}
        for account, history in accounts_.items() for i, (day, action, shares, price) in enumerate(history)
    ]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema("raw_transactions"))


def test_all_bought_shares_can_be_sold_after_splits(spark):
    """Neither many small splits nor a huge one leaves shares over or stops a report."""
    cases = {"small": ("10000", ["1.0001"] * 3, "10003.00030001"), "huge": ("0.01", ["2000000000"], "20000000"), "large": ("10000", ["123456"], "1234560000"), "back": ("10000", ["0.5", "3"], "15000")}
    rows = transactions(spark, **{
        name: [(0, "BUY", bought, "5"), *[(i + 1, "SPLIT", "1", r) for i, r in enumerate(ratios)], (9, "SELL", sold, "7")] for name, (bought, ratios, sold) in cases.items()
    })
    gains = {r.account_id: r for r in accounts.realized_gains(rows).collect()}
    assert all(gains[name].unmatched_shares == 0 and gains[name].cost == pytest.approx(float(cases[name][0]) * 5) for name in cases)
    none = spark.createDataFrame([], schema("raw_portfolio_holdings"))
    assert [r.traded_shares for r in holdings.reconcile_holdings(none, rows).collect()] == [0] * 4
    history = splits.holdings_history(none, rows).collect()
    assert {name: sum(r.account_id == name for r in history) for name in cases} == {name: len(ratios) + 1 for name, (_, ratios, _) in cases.items()}
    closes = spark.createDataFrame([("X", dt.date(2025, 1, 2), Decimal(5))], "symbol string, trade_date date, close decimal(19,4)")
    assert accounts.account_statements(none, rows, closes, 2025).count() == 48


def test_sensitivity_shuffles_daily_returns_only_once(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 21)]
    daily = spark.createDataFrame([(a, d, 0.01 * (i % 3)) for a in "abc" for i, d in enumerate(days)], "account_id string, trade_date date, daily_return double")
    known = spark.createDataFrame([(n, d, Decimal(i * i)) for n in ("rate", "jobs") for i, d in enumerate(days[::5])], "indicator_name string, indicator_date date, indicator_value decimal(18,4)")
    got = returns.indicator_sensitivity(daily, known)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(account_id", plan)) == 1
    assert {(r.account_id, r.indicator_name, r.intervals) for r in got.collect()} == {(a, n, 3) for a in "abc" for n in ("rate", "jobs")}


def test_rate_matches_a_plain_search():
    draw = random.Random(4)
    grid = np.expm1(np.linspace(np.log1p(invested.LOWEST), np.log1p(invested.HIGHEST), 200_001))
    for _ in range(150):
        years = np.array(sorted(draw.sample(range(366), draw.randrange(1, 6)))) / 365
        amounts = np.array([draw.uniform(-1, 1) * 10 ** draw.randrange(5) for _ in years])
        sums = (amounts * (1 + grid[:, None]) ** years).sum(1)
        crossings = np.flatnonzero(np.diff(np.sign(sums)) != 0)
        got = invested.solve_rate(years, amounts)
        if not len(crossings):
            assert got is None or abs((amounts * (1 + got) ** years).sum()) <= 1e-6 * np.abs(amounts).max()
        else:
            want = grid[crossings][np.abs(grid[crossings]).argmin()]
            assert got == pytest.approx(want, rel=1e-3, abs=1e-3)
    assert invested.solve_rate(np.array([1.0, 0.0]), np.array([100.0, -110.0])) == pytest.approx(0.1)
    assert invested.solve_rate(np.array([1.0, 0.0]), np.array([0.0, 0.0])) is None
    assert invested.solve_rate(np.array([1.0, 0.0]), np.array([5.0, 10.0])) is None


def test_money_weighted_returns_solve_each_accounts_equation(spark, odd_dir):
    """Opening value and payments grown at the rate give the closing value of the account's statement."""
    t = Tables(spark, odd_dir)
    statement = {(r.account_id, r.month.month): r for r in reports.account_statements_job(spark, odd_dir).collect()}
    got = reports.money_weighted_returns_job(spark, odd_dir).collect()
    assert {r.account_id for r in got} == {a for a, _ in statement}
    paid = {}
    for r in counted_rows(t.transactions).where("year(transaction_date) = 2025").collect():
        sign = {"BUY": 1, "TRANSFER_IN": 1, "SELL": -1, "TRANSFER_OUT": -1, "DIVIDEND": -1}.get(r.action, 0)
        paid.setdefault(r.account_id, []).append(((DEFAULT.today - r.transaction_date).days / 365, sign * float(r.shares * r.price) + float(r.fees or 0)))
    for r in got:
        assert r.opening_value == pytest.approx(statement[r.account_id, 1].opening_value) and r.closing_value == pytest.approx(statement[r.account_id, 12].closing_value)
        flows = paid.get(r.account_id, [])
        assert r.paid_in == pytest.approx(sum(a for _, a in flows), abs=1e-6)
        if r.annual_return is not None:
            terms = [r.opening_value * (1 + r.annual_return), *[a * (1 + r.annual_return) ** y for y, a in flows]]
            assert sum(terms) == pytest.approx(r.closing_value, abs=1e-6 * max(1, *map(abs, terms)))


def test_drift_stays_within_its_error_and_later_runs_read_no_old_prices(spark, data_dir):
    want = {r[0]: r[1:] for r in duck_rows(duck(data_dir), drift.PRICE_CHANGE_DRIFT_SQL)[1]}

    def assert_right(rows):
        got = {r.month: (r.returns, r.earlier_returns, r.drift) for r in rows}
        assert got.keys() == want.keys()
        for month, (returns, earlier, distance) in got.items():
            assert (returns, earlier) == want[month][:2] and abs(distance - want[month][2]) <= 0.01

    assert_right(reports.price_change_drift_job(spark, data_dir).collect())
    market, root = Tables(spark, data_dir).market, work_dir(spark, "drift")
    long = DEFAULT.replace(lookback_years=3)
    for day in (dt.datetime(2025, 6, 3, 12, tzinfo=UTC), dt.datetime(2025, 12, 1, 12, tzinfo=UTC)):
        drift.keep_daily_summaries(market, root, long.replace(as_of=day))
    late = market.where("timestamp >= '2025-12-01'")  # nothing older is there to be read
    kept = drift.keep_daily_summaries(late, root, long)
    everything = drift.keep_daily_summaries(market, work_dir(spark, "drift"), long)
    assert {r.trade_date: r.returns for r in kept.collect()} == {r.trade_date: r.returns for r in everything.collect()}
