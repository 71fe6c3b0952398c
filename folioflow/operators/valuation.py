"""Valuation: price each position, total the book, label concentration and performance.

Values are kept as exact decimals until the last projection and only then
converted to double, so labels are decided on exact values. Totals across all
accounts are one aggregate row joined back by broadcast; totals per account
are an aggregate joined on account_id, which AQE broadcasts when small and
splits when one account is much larger than the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions import labels
from ..functions.exprs import dec, exact_product, safe_ratio, ts_lit
from ..functions.local import with_one_row
from ..session import checkpoint_root
from . import holdings as H
from . import prices as P

MART_COLUMNS = (
    "account_id",
    "symbol",
    "shares",
    "avg_cost",
    "cost_basis",
    "sector",
    "industry",
    "position_size_category",
    "current_price",
    "daily_change_pct",
    "volume",
    "price_timestamp",
    "market_value",
    "unrealized_pnl",
    "return_percentage",
    "profit_margin",
    "updated_at",
    "total_portfolio_value",
    "total_cost_basis",
    "total_unrealized_pnl",
    "allocation_percentage",
    "concentration_risk",
    "performance_category",
    "analysis_timestamp",
)

SIMPLE_MART_COLUMNS = tuple(
    c for c in MART_COLUMNS if c not in ("position_size_category", "daily_change_pct", "profit_margin")
)



def reusable_quotes(quotes: DataFrame) -> DataFrame:
    """Checkpoint the one-row-per-symbol quotes.

    The mart reads them twice (rows and totals); without this the price
    table would be scanned and ranked twice. The checkpoint holds one row per
    symbol and goes to the shared checkpoint folder.
    """
    checkpoint_root(quotes.sparkSession)
    return quotes.checkpoint(eager=True)


def valuation_positions(holdings: DataFrame) -> DataFrame:
    """Positions the mart values: positive shares and positive cost, repeats kept."""
    return holdings.where((F.col("shares") > 0) & (F.col("avg_cost") > 0))


def attach_price(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join on the exact symbol; ``quotes`` has one row per symbol."""
    return positions.join(quotes.withColumn("_priced", F.lit(True)), "symbol", "left")


def exact_values(priced: Column, price: Column, pnl_needs_cost: bool = False) -> tuple[Column, Column]:
    """Exact market value and unrealized P&L of a joined position."""
    mv = F.when(priced, exact_product(F.col("shares"), price)).otherwise(dec("0"))
    pnl = mv - F.col("cost_basis")
    if pnl_needs_cost:
        pnl = F.when(priced & F.col("cost_basis").isNotNull(), pnl).otherwise(dec("0"))
    else:
        pnl = F.when(priced, pnl).otherwise(dec("0"))
    return mv, pnl


def with_totals(positions: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Add exact totals of value, cost and P&L over all rows or per group."""
    aggs = [
        F.sum("_mv").alias("_total_mv"),
        F.sum("cost_basis").alias("_total_cost"),
        F.sum("_pnl").alias("_total_pnl"),
    ]
    if not group_by:
        # A global aggregate is exactly one row: a bounded broadcast.
        return with_one_row(positions, positions.agg(*aggs))
    totals = positions.groupBy(*group_by).agg(*aggs)
    return positions.join(totals, group_by, "left")


EXACT_COLUMNS = ("_mv", "_pnl", "_total_mv")


def finish_mart(df: DataFrame, settings: Settings, columns: tuple[str, ...]) -> DataFrame:
    total_mv = F.coalesce(F.col("_total_mv"), dec("0"))
    out = {
        "market_value": F.col("_mv").cast("double"),
        "unrealized_pnl": F.col("_pnl").cast("double"),
        "total_portfolio_value": total_mv.cast("double"),
        "total_cost_basis": F.coalesce(F.col("_total_cost"), dec("0")).cast("double"),
        "total_unrealized_pnl": F.coalesce(F.col("_total_pnl"), dec("0")).cast("double"),
        "allocation_percentage": safe_ratio(F.col("_mv"), total_mv, 100.0),
        "concentration_risk": labels.concentration_risk(F.col("_mv"), total_mv),
        "performance_category": labels.performance_category(F.col("_pnl"), F.col("cost_basis")),
        "analysis_timestamp": ts_lit(settings.as_of),
        "_total_mv": total_mv,
    }
    return df.select(*[out[c].alias(c) if c in out else F.col(c) for c in columns])


def portfolio_performance(
    market: DataFrame,
    holdings: DataFrame,
    settings: Settings = DEFAULT,
    group_by: list[str] | None = None,
    keep_exact: bool = False,
) -> DataFrame:
    """The valuation mart: valid positions at the latest fresh valid price.

    ``group_by=["account_id"]`` computes totals, allocation and concentration
    within each account instead of across the whole book. ``keep_exact``
    also returns the exact decimal value, P&L and total (``_mv``, ``_pnl``,
    ``_total_mv``) for reports that round them.
    """
    quotes = reusable_quotes(P.latest_fresh_prices(market, settings))
    positions = valuation_positions(holdings).withColumns(
        {
            "cost_basis": H.cost_basis_col(),
            "position_size_category": labels.position_size(H.cost_product()),
        }
    )
    priced = F.coalesce(F.col("_priced"), F.lit(False))
    joined = attach_price(positions, quotes)
    mv, pnl = exact_values(priced, F.col("current_price"))
    valued = joined.withColumns(
        {
            "current_price": F.when(priced, F.col("current_price")).otherwise(dec("0")).cast("decimal(19,4)"),
            "daily_change_pct": F.when(priced, F.col("daily_change_pct")).otherwise(F.lit(0.0)),
            "_mv": mv,
            "_pnl": pnl,
        }
    ).withColumns(
        {
            "return_percentage": safe_ratio(F.col("_pnl"), F.col("cost_basis"), 100.0),
            "profit_margin": safe_ratio(F.col("_pnl"), F.col("_mv")),
        }
    )
    columns = MART_COLUMNS + (EXACT_COLUMNS if keep_exact else ())
    return finish_mart(with_totals(valued, group_by), settings, columns)


def portfolio_performance_simple(
    market: DataFrame, holdings: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Mart on the raw tables: every held position at the newest raw price."""
    quotes = reusable_quotes(
        P.latest_market_prices(market, settings).select(
            "symbol",
            F.col("price").alias("current_price"),
            "volume",
            F.col("timestamp").alias("price_timestamp"),
        )
    )
    positions = H.held(holdings).withColumn("cost_basis", H.cost_basis_col())
    priced = F.coalesce(F.col("_priced"), F.lit(False))
    joined = attach_price(positions, quotes)
    mv, pnl = exact_values(priced, F.col("current_price"), pnl_needs_cost=True)
    valued = joined.withColumns(
        {
            "current_price": F.when(priced, F.col("current_price")).otherwise(dec("0")).cast("decimal(19,4)"),
            "_mv": mv,
            "_pnl": pnl,
        }
    ).withColumn("return_percentage", safe_ratio(F.col("_pnl"), F.col("cost_basis"), 100.0))
    return finish_mart(with_totals(valued), settings, SIMPLE_MART_COLUMNS)


def current_portfolio_summary(market: DataFrame, holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each held position at the newest raw price of its symbol, no account or totals."""
    quotes = P.latest_market_prices(market, settings).select("symbol", F.col("price").alias("current_price"))
    positions = H.held(holdings).withColumn("cost_basis", H.cost_basis_col())
    priced = F.coalesce(F.col("_priced"), F.lit(False))
    mv, pnl = exact_values(priced, F.col("current_price"), pnl_needs_cost=True)
    return attach_price(positions, quotes).select(
        "symbol",
        "shares",
        "avg_cost",
        "cost_basis",
        F.when(priced, F.col("current_price")).otherwise(dec("0")).cast("decimal(19,4)").alias("current_price"),
        mv.cast("double").alias("market_value"),
        pnl.cast("double").alias("unrealized_pnl"),
        safe_ratio(pnl, F.col("cost_basis"), 100.0).alias("return_percentage"),
        "sector",
        "industry",
        "updated_at",
    )


# Expected-result SQL (DuckDB, default settings) stating what the valuation marts return.
_QUOTES_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, created_at DESC, id DESC) AS rn
  FROM raw_market_data
  WHERE price > 0.01 AND price < 50000
    AND "timestamp" >= TIMESTAMPTZ '2023-12-31 00:00:00+00'
    AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
), quotes AS (
  SELECT a.symbol, a.price AS q_price,
         CASE WHEN b.price IS NULL THEN 0.0 ELSE CAST((a.price - b.price) AS DOUBLE) / CAST(b.price AS DOUBLE) END AS q_change,
         a.volume AS q_volume, a."timestamp" AS q_ts
  FROM ranked a LEFT JOIN ranked b ON a.symbol = b.symbol AND b.rn = 2
  WHERE a.rn = 1 AND a."timestamp" >= TIMESTAMPTZ '2025-12-30 23:00:00+00'
), valued AS (
  SELECT h.account_id, h.symbol, h.shares, h.avg_cost,
         CAST(ROUND(h.shares * h.avg_cost, 2) AS DECIMAL(19,2)) AS cost_basis,
         h.sector, h.industry,
         CASE WHEN h.shares * h.avg_cost < 1000 THEN 'Small' WHEN h.shares * h.avg_cost < 10000 THEN 'Medium'
              WHEN h.shares * h.avg_cost < 100000 THEN 'Large' ELSE 'Very Large' END AS position_size_category,
         COALESCE(q.q_price, 0) AS current_price, COALESCE(q.q_change, 0.0) AS daily_change_pct,
         q.q_volume AS volume, q.q_ts AS price_timestamp,
         CASE WHEN q.symbol IS NULL THEN 0 ELSE h.shares * q.q_price END AS mv,
         CASE WHEN q.symbol IS NULL THEN 0 ELSE h.shares * q.q_price - CAST(ROUND(h.shares * h.avg_cost, 2) AS DECIMAL(19,2)) END AS pnl,
         h.updated_at
  FROM raw_portfolio_holdings h LEFT JOIN quotes q ON h.symbol = q.symbol
  WHERE h.shares > 0 AND h.avg_cost > 0
)"""

_MART_SELECT_SQL = """
SELECT account_id, symbol, shares, avg_cost, cost_basis, sector, industry, position_size_category,
       CAST(current_price AS DECIMAL(19,4)) AS current_price, daily_change_pct, volume, price_timestamp,
       CAST(mv AS DOUBLE) AS market_value, CAST(pnl AS DOUBLE) AS unrealized_pnl,
       CASE WHEN cost_basis > 0 THEN CAST(pnl AS DOUBLE) / CAST(cost_basis AS DOUBLE) * 100 ELSE 0.0 END AS return_percentage,
       CASE WHEN mv > 0 THEN CAST(pnl AS DOUBLE) / CAST(mv AS DOUBLE) ELSE 0.0 END AS profit_margin,
       updated_at,
       CAST(t_mv AS DOUBLE) AS total_portfolio_value, CAST(t_cost AS DOUBLE) AS total_cost_basis,
       CAST(t_pnl AS DOUBLE) AS total_unrealized_pnl,
       CASE WHEN t_mv > 0 THEN CAST(mv AS DOUBLE) / CAST(t_mv AS DOUBLE) * 100 ELSE 0.0 END AS allocation_percentage,
       CASE WHEN t_mv > 0 AND mv * 5 > t_mv THEN 'High Concentration'
            WHEN t_mv > 0 AND mv * 10 > t_mv THEN 'Medium Concentration' ELSE 'Diversified' END AS concentration_risk,
       CASE WHEN cost_basis > 0 AND pnl * 100 > 20 * cost_basis THEN 'Strong Performer'
            WHEN cost_basis > 0 AND pnl * 100 > 5 * cost_basis THEN 'Good Performer'
            WHEN cost_basis <= 0 OR pnl * 100 > -5 * cost_basis THEN 'Neutral'
            WHEN pnl * 100 > -20 * cost_basis THEN 'Underperformer' ELSE 'Poor Performer' END AS performance_category,
       TIMESTAMPTZ '2025-12-31 23:00:00+00' AS analysis_timestamp
"""

PORTFOLIO_PERFORMANCE_SQL = (
    "WITH" + _QUOTES_SQL + """, totals AS (
  SELECT SUM(mv) AS t_mv, SUM(cost_basis) AS t_cost, SUM(pnl) AS t_pnl FROM valued
)""" + _MART_SELECT_SQL + "FROM valued CROSS JOIN totals"
)

ACCOUNT_PORTFOLIO_PERFORMANCE_SQL = (
    "WITH" + _QUOTES_SQL + """, totals AS (
  SELECT account_id AS t_account, SUM(mv) AS t_mv, SUM(cost_basis) AS t_cost, SUM(pnl) AS t_pnl FROM valued GROUP BY account_id
)""" + _MART_SELECT_SQL + "FROM valued JOIN totals ON valued.account_id = totals.t_account"
)

_RAW_QUOTES_SQL = """
latest AS (
  SELECT symbol, price, volume, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, created_at DESC, id DESC) AS rn
    FROM raw_market_data WHERE "timestamp" <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
  ) WHERE rn = 1
), valued AS (
  SELECT h.account_id, h.symbol, h.shares, h.avg_cost,
         CAST(ROUND(h.shares * h.avg_cost, 2) AS DECIMAL(19,2)) AS cost_basis, h.sector, h.industry,
         CAST(COALESCE(l.price, 0) AS DECIMAL(19,4)) AS current_price, l.volume, l."timestamp" AS price_timestamp,
         CASE WHEN l.symbol IS NULL THEN 0 ELSE h.shares * l.price END AS mv,
         CASE WHEN l.symbol IS NULL OR h.shares * h.avg_cost IS NULL THEN 0
              ELSE h.shares * l.price - CAST(ROUND(h.shares * h.avg_cost, 2) AS DECIMAL(19,2)) END AS pnl,
         h.updated_at
  FROM raw_portfolio_holdings h LEFT JOIN latest l ON h.symbol = l.symbol
  WHERE h.shares > 0
)"""

PORTFOLIO_PERFORMANCE_SIMPLE_SQL = "WITH" + _RAW_QUOTES_SQL + """, totals AS (
  SELECT SUM(mv) AS t_mv, SUM(cost_basis) AS t_cost, SUM(pnl) AS t_pnl FROM valued
)
SELECT account_id, symbol, shares, avg_cost, cost_basis, sector, industry, current_price, volume, price_timestamp,
       CAST(mv AS DOUBLE) AS market_value, CAST(pnl AS DOUBLE) AS unrealized_pnl,
       CASE WHEN cost_basis > 0 THEN CAST(pnl AS DOUBLE) / CAST(cost_basis AS DOUBLE) * 100 ELSE 0.0 END AS return_percentage,
       updated_at,
       CAST(t_mv AS DOUBLE) AS total_portfolio_value, CAST(t_cost AS DOUBLE) AS total_cost_basis,
       CAST(t_pnl AS DOUBLE) AS total_unrealized_pnl,
       CASE WHEN t_mv > 0 THEN CAST(mv AS DOUBLE) / CAST(t_mv AS DOUBLE) * 100 ELSE 0.0 END AS allocation_percentage,
       CASE WHEN t_mv > 0 AND mv * 5 > t_mv THEN 'High Concentration'
            WHEN t_mv > 0 AND mv * 10 > t_mv THEN 'Medium Concentration' ELSE 'Diversified' END AS concentration_risk,
       CASE WHEN cost_basis > 0 AND pnl * 100 > 20 * cost_basis THEN 'Strong Performer'
            WHEN cost_basis > 0 AND pnl * 100 > 5 * cost_basis THEN 'Good Performer'
            WHEN cost_basis IS NULL OR cost_basis <= 0 OR pnl * 100 > -5 * cost_basis THEN 'Neutral'
            WHEN pnl * 100 > -20 * cost_basis THEN 'Underperformer' ELSE 'Poor Performer' END AS performance_category,
       TIMESTAMPTZ '2025-12-31 23:00:00+00' AS analysis_timestamp
FROM valued CROSS JOIN totals
"""

CURRENT_PORTFOLIO_SUMMARY_SQL = "WITH" + _RAW_QUOTES_SQL + """
SELECT symbol, shares, avg_cost, cost_basis, current_price,
       CAST(mv AS DOUBLE) AS market_value, CAST(pnl AS DOUBLE) AS unrealized_pnl,
       CASE WHEN cost_basis > 0 THEN CAST(pnl AS DOUBLE) / CAST(cost_basis AS DOUBLE) * 100 ELSE 0.0 END AS return_percentage,
       sector, industry, updated_at
FROM valued
"""
