"""Return metrics: compounding equals the ratio of closes; Sharpe and alpha follow their definitions."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from folioflow.operators import prices as P
from folioflow.operators import returns as R
from folioflow.plans import reports
from folioflow.sources.tables import Tables


def test_twr_equals_last_over_first_close(spark, data_dir):
    closes = P.daily_closes(Tables(spark, data_dir).market)
    start, end = dt.date(2025, 6, 1), dt.date(2025, 12, 15)
    twr = {r.symbol: r for r in R.time_weighted_return(closes, start, end).collect()}
    inside = closes.where(F.col("trade_date").between(start, end))
    w = inside.groupBy("symbol").agg(
        F.min_by("close", "trade_date").alias("first"), F.max_by("close", "trade_date").alias("last"), F.count("*").alias("n")
    )
    for r in w.collect():
        got = twr[r.symbol]
        assert got.days == r.n - 1
        assert math.isclose(got.twr, float(r["last"]) / float(r["first"]) - 1, rel_tol=1e-9, abs_tol=1e-12)


def test_sharpe_matches_definition(spark, data_dir):
    daily = reports.portfolio_daily_returns_job(spark, data_dir)
    by_account = {}
    for r in daily.collect():
        by_account.setdefault(r.account_id, []).append(r.daily_return)
    got = {r.account_id: r for r in R.sharpe_ratio(daily).collect()}
    for acct, rets in list(by_account.items())[:50]:
        g = got[acct]
        assert g.days == len(rets)
        if len(rets) >= 2 and statistics.stdev(rets) > 0:
            s = statistics.stdev(rets)
            want = (252 * statistics.fmean(rets) - 0.05) / (math.sqrt(252) * s)
            assert math.isclose(g.sharpe_ratio, want, rel_tol=1e-7)
        else:
            assert g.sharpe_ratio is None


def test_alpha_on_shared_dates(spark, data_dir):
    daily = reports.portfolio_daily_returns_job(spark, data_dir)
    bench = P.benchmark_returns(Tables(spark, data_dir).raw_benchmark_data)
    b = {r.trade_date: r.benchmark_return for r in bench.collect()}
    per = {}
    for r in daily.collect():
        if r.trade_date in b:
            per.setdefault(r.account_id, []).append((r.daily_return, b[r.trade_date]))
    got = {r.account_id: r for r in R.alpha(daily, bench).collect()}
    assert set(got) == set(per)
    for acct, pairs in list(per.items())[:50]:
        p = math.prod(1 + x for x, _ in pairs) - 1
        q = math.prod(1 + y for _, y in pairs) - 1
        assert got[acct].shared_days == len(pairs)
        assert math.isclose(got[acct].alpha, p - q, rel_tol=1e-7, abs_tol=1e-12)


def test_steady_returns_carry_no_risk(spark):
    """Made-up closes: X gains exactly a tenth each day, Y does not; account a holds X alone, b holds both."""
    days = [dt.date(2025, 11, 28), dt.date(2025, 12, 1), dt.date(2025, 12, 2)]
    prices = {"X": ("1.00", "1.10", "1.21", "1.331"), "Y": ("2.00", "2.00", "3.00", "1.50")}
    rows = [(s, d, Decimal(p[i + 1]), float(p[i + 1]) / float(p[i]) - 1, Decimal(p[i])) for s, p in prices.items() for i, d in enumerate(days)]
    closes = spark.createDataFrame(rows, "symbol string, trade_date date, close decimal(19,4), daily_return double, prev_close decimal(19,4)")
    held = [("a", "X", Decimal(1), Decimal(1)), ("b", "X", Decimal(2), Decimal(1)), ("b", "Y", Decimal(1), Decimal(1))]
    holdings = spark.createDataFrame(held, "account_id string, symbol string, shares decimal(18,8), avg_cost decimal(19,4)")
    alone, x, y = R.risk_contributions(holdings, closes).orderBy("account_id", "symbol").collect()
    assert (alone.days, alone.contribution, alone.contribution_percent) == (3, None, None)
    volatility = math.sqrt(252) * statistics.stdev([0.2 / 4, 1.22 / 4.2, (0.242 - 1.5) / 5.42])
    assert math.isclose(x.contribution + y.contribution, volatility, rel_tol=1e-9)
    assert math.isclose(x.contribution_percent + y.contribution_percent, 100)
