"""A hand-worked portfolio: eight holdings, ten prices, every label and total known.

The holdings and prices are made up for the test. Values were worked out by
hand from the valuation rules; prices without a time are stamped 10:00 on
the valuation day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from folioflow import Settings, schemas
from folioflow.operators import valuation as V
from folioflow.plans import reports

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 6, 3, 12, 0, tzinfo=UTC)
NOON = dt.datetime(2024, 6, 3, 10, 0, tzinfo=UTC)

HOLDINGS = [  # symbol, shares, avg_cost, sector
    ("KELP", "200", "40", "Energy"),
    ("MOSS", "10", "700", "Health"),
    ("FERN", "30", "100", "Health"),
    ("REED", "50", "20", "Energy"),
    ("DUNE", "4", "500", "Health"),
    ("LARK", "17", "50", "Health"),
    ("GULL", "40", "30", "Health"),
    ("WREN", "6", "10", "Health"),
]

PRICES = [  # symbol, price, timestamp
    ("KELP", "50", NOON),
    ("MOSS", "665", dt.datetime(2024, 6, 2, 12, 0, 0, tzinfo=UTC)),  # exactly 24 h old: still fresh
    ("FERN", "96", dt.datetime(2024, 6, 2, 20, 0, tzinfo=UTC)),
    ("FERN", "120", NOON),
    ("REED", "16", NOON),
    ("DUNE", "500", dt.datetime(2024, 5, 31, 20, 0, tzinfo=UTC)),
    ("DUNE", "525", NOON),
    ("LARK", "50", NOON),
    ("GULL", "35", dt.datetime(2024, 6, 2, 11, 59, 59, tzinfo=UTC)),  # one second too old
    ("WREN", "60000", NOON),  # above the valid range
]

EXPECTED = {  # market_value, unrealized_pnl, return %, daily change, allocation %, concentration, performance
    "KELP": (10000, 2000, 25, 0, 41.6667, "High Concentration", "Strong Performer"),
    "MOSS": (6650, -350, -5, 0, 27.7083, "High Concentration", "Underperformer"),
    "FERN": (3600, 600, 20, 0.25, 15, "Medium Concentration", "Good Performer"),
    "REED": (800, -200, -20, 0, 3.3333, "Diversified", "Poor Performer"),
    "DUNE": (2100, 100, 5, 0.05, 8.75, "Diversified", "Neutral"),
    "LARK": (850, 0, 0, 0, 3.5417, "Diversified", "Neutral"),
    "GULL": (0, 0, 0, 0, 0, "Diversified", "Neutral"),
    "WREN": (0, 0, 0, 0, 0, "Diversified", "Neutral"),
}


@pytest.fixture(scope="module")
def book(spark):
    holdings = spark.createDataFrame(
        [
            (f"h{i}", "default", s, Decimal(sh), Decimal(c), sec, None, "equity", "USD", AS_OF, AS_OF)
            for i, (s, sh, c, sec) in enumerate(HOLDINGS)
        ],
        schemas.schema("raw_portfolio_holdings"),
    )
    market = spark.createDataFrame(
        [(f"p{i}", s, Decimal(p), 100, None, None, None, None, None, ts, "test", ts, None) for i, (s, p, ts) in enumerate(PRICES)],
        schemas.schema("raw_market_data"),
    )
    return market, holdings, Settings(as_of=AS_OF)


def test_mart_values_and_labels(book):
    market, holdings, settings = book
    rows = {r.symbol: r for r in V.portfolio_performance(market, holdings, settings).collect()}
    assert set(rows) == set(EXPECTED)
    for sym, (mv, pnl, ret, chg, alloc, conc, perf) in EXPECTED.items():
        r = rows[sym]
        assert r.market_value == pytest.approx(mv) and r.unrealized_pnl == pytest.approx(pnl)
        assert r.return_percentage == pytest.approx(ret) and r.daily_change_pct == pytest.approx(chg)
        assert r.allocation_percentage == pytest.approx(alloc, abs=5e-5)
        assert (r.concentration_risk, r.performance_category) == (conc, perf), sym
    first = rows["KELP"]
    assert (first.total_portfolio_value, first.total_cost_basis, first.total_unrealized_pnl) == (24000.0, 23110.0, 2150.0)
    assert rows["GULL"].price_timestamp is None and rows["GULL"].current_price == Decimal("0.0000")


def test_kpis_and_sectors(book):
    market, holdings, settings = book
    mart = V.portfolio_performance(market, holdings, settings)
    k = reports.portfolio_kpis(mart).collect()[0]
    assert k.position_count == 8 and k.avg_return == pytest.approx(3.125)
    assert k.overall_return == pytest.approx(2150 / 23110 * 100)
    sectors = {r.sector: r for r in reports.sector_allocation(mart).collect()}
    assert sectors["Health"].total_value == pytest.approx(13200) and sectors["Health"].holdings_count == 6
    assert sectors["Health"].avg_return == pytest.approx(20 / 6)
    assert sectors["Energy"].total_value == pytest.approx(10800) and sectors["Energy"].avg_return == pytest.approx(2.5)


def test_simple_mart_prices_everything(book):
    market, holdings, settings = book
    rows = V.portfolio_performance_simple(market, holdings, settings).collect()
    assert rows[0].total_portfolio_value == pytest.approx(385400)
