"""Account history: realized gains against a plain reading of every sale, statements and risk figures against SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from folioflow.config import DEFAULT, UTC
from folioflow.operators import accounts as A
from folioflow.operators import prices as P
from folioflow.plans import refresh as RF
from folioflow.plans import reports
from folioflow.schemas import schema
from folioflow.session import work_dir
from folioflow.sources.tables import Tables
from folioflow.streaming import prices as SP

from .oracle import assert_same, duck


def sale_by_sale(rows) -> dict:
    """Realized gains by walking through each account and symbol's rows in order, with exact fractions."""
    kept = {r for r in rows if r.action in ("BUY", "SELL", "SPLIT") and r.transaction_date <= DEFAULT.today and (r.shares or 0) > 0 and (r.price or 0) > 0}
    pairs, out = defaultdict(list), {}
    for r in kept:
        pairs[r.account_id, r.symbol].append(r)
    for pair, history in pairs.items():
        history.sort(key=lambda r: (r.transaction_date, ("SPLIT", "BUY", "SELL").index(r.action), r.created_at, r.transaction_id or "", r.price, r.shares, r.fees or 0))
        lots = []
        for r in history:
            shares, fees = Fraction(r.shares), Fraction(r.fees or 0)
            if r.action == "SPLIT":
                lots = [[n * Fraction(r.price), cost] for n, cost in lots]
            elif r.action == "BUY":
                lots.append([shares, shares * Fraction(r.price) + fees])
            else:
                sums = out.setdefault((*pair, r.transaction_date.year), [Fraction(0)] * 4)
                left, cost = shares, Fraction(0)
                while left and lots:
                    n, paid = lots.pop(0)
                    taken = min(n, left)
                    cost += paid * taken / n
                    left -= taken
                    if taken < n:
                        lots.insert(0, [n - taken, paid * (n - taken) / n])
                amounts = shares, left, (shares * Fraction(r.price) - fees) * (shares - left) / shares, cost
                out[(*pair, r.transaction_date.year)] = [a + b for a, b in zip(sums, amounts)]
    return out


def assert_gains(rows, transactions):
    want = sale_by_sale(rows)
    got = A.realized_gains(transactions).collect()
    assert {(r.account_id, r.symbol, r.sale_year) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        sold, missing, proceeds, cost = want[r.account_id, r.symbol, r.sale_year]
        assert r.shares_sold == sold
        places = Decimal(missing.numerator) / Decimal(missing.denominator)
        assert r.unmatched_shares == places.quantize(Decimal("1e-8"), ROUND_HALF_UP)
        for value, exact in ((r.proceeds, proceeds), (r.cost, cost), (r.realized_gain, proceeds - cost)):
            assert math.isclose(value, exact, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_realized_gains_of_the_tables(spark, folder):
    transactions = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).transactions
    assert_gains(transactions.collect(), transactions)


def test_realized_gains_of_busy_accounts(spark):
    """Made-up trades: few pairs and days, so splits, oversold positions, shared days and missing names all occur."""
    draw, rows = random.Random(5), []
    for i in range(1500):
        action = draw.choices(("BUY", "SELL", "SPLIT", "DIVIDEND"), (10, 9, 1, 1))[0]
        price = Decimal(draw.choice(("0.5", "2", "3"))) if action == "SPLIT" else Decimal(draw.randint(1, 90_000)) / 100
        day = dt.date(2021 + draw.randrange(5), draw.randint(1, 12), draw.randint(1, 4))
        row = {
            "transaction_id": None if i % 50 == 0 else f"t{i}", "account_id": draw.choice(("a", "b", None)), "symbol": draw.choice(("AB", "CD", "EF", None)),
            "transaction_date": day, "action": action, "shares": Decimal(draw.randint(1, 10**10)) / 10**8, "price": price,
            "fees": draw.choice((None, Decimal("1.25"))), "created_at": dt.datetime(2025, 1, draw.randint(1, 3), tzinfo=UTC),
        }
        rows += [row] * draw.choice((1, 1, 1, 2))
    layout = schema("raw_transactions")
    transactions = spark.createDataFrame([tuple(r.get(c) for c in layout.names) for r in rows], layout)
    assert_gains(transactions.collect(), transactions)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(reports.account_statements_job(spark, path), duck(path), A.ACCOUNT_STATEMENTS_SQL)
    assert_same(reports.account_risk_report_job(spark, path), duck(path), reports.ACCOUNT_RISK_SQL)
    assert_same(SP.stream_hourly_bars_job(spark, path), duck(path), P.HOURLY_BARS_SQL)


def test_each_statement_opens_where_the_last_one_closed(spark, data_dir):
    lines = defaultdict(list)
    for r in reports.account_statements_job(spark, data_dir, DEFAULT.replace(as_of="2025-05-20")).orderBy("month").collect():
        lines[r.account_id].append(r)
    for account in lines.values():
        assert [r.month for r in account] == [dt.date(2025, m, 1) for m in range(1, 6)]
        assert all(a.closing_value == b.opening_value for a, b in zip(account, account[1:]))
    assert reports.account_statements_job(spark, data_dir, year=2026).count() == 0


def test_risk_of_a_known_path(spark):
    """Made-up returns: the loss from 1.1 to 0.88 is the deepest."""
    days = [dt.date(2025, 1, d) for d in range(1, 6)]
    daily = spark.createDataFrame(list(zip("aaaaa", days, (0.1, -0.2, 0.5, -0.1, 0.0))) + [("b", days[0], 0.3)], "account_id string, trade_date date, daily_return double")
    market = spark.createDataFrame(list(zip(days, (0.05, -0.1, 0.25))), "trade_date date, benchmark_return double")
    from folioflow.operators.returns import account_risk

    a, b = account_risk(daily, market).orderBy("account_id").collect()
    assert (a.days, a.trough_date) == (5, days[1]) and math.isclose(a.max_drawdown, -0.2) and math.isclose(a.beta, 2)
    assert math.isclose(a.value_at_risk, 0.2 - 0.2 * 0.1)  # a fifth of the way from the lowest return to the next
    assert (b.days, b.max_drawdown, b.trough_date, b.value_at_risk, b.beta) == (1, 0.0, None, -0.3, None)


def test_catching_up_loads_nothing_twice(spark, data_dir):
    root = work_dir(spark, "missed-days")
    span = {"first_day": dt.date(2025, 12, 26), "last_day": dt.date(2025, 12, 29)}  # a weekend lies between
    first = RF.refresh_missed_days_job(spark, data_dir, root=root, **span).collect()
    assert [r.run_date for r in first] == [span["first_day"], span["last_day"]]
    assert sum(r.prices_loaded for r in first) and sum(r.transactions_loaded for r in first)
    stored = spark.read.parquet(os.path.join(root, "transactions"))
    assert stored.count() == stored.select("transaction_id").distinct().count() == sum(r.transactions_loaded for r in first)
    again = RF.refresh_missed_days_job(spark, data_dir, root=root, **span).collect()
    assert [(r.prices_loaded, r.transactions_loaded) for r in again] == [(0, 0), (0, 0)]
