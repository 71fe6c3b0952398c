"""Subtotals of the valued portfolio at every level from the whole book down to single symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import safe_ratio
from ..functions.local import with_one_row
from .valuation import PORTFOLIO_PERFORMANCE_SQL

LEVELS = {"account": "account_id", "sector": "sector", "industry": "industry", "symbol": "symbol"}


def portfolio_drilldown(mart: DataFrame) -> DataFrame:
    """Positions, value, cost and profit per level and group, and each group's share of the one that contains it.

    ``mart`` must keep its exact values. One rollup gives all levels from one
    scan. A group's parent is the sum of its siblings, a window over what one
    account holds; the total over all accounts is one row that every task gets.
    """
    columns = list(LEVELS.values())
    depth = F.lit(4) - F.bit_count(F.grouping_id())
    sums = mart.rollup(*columns).agg(
        depth.alias("depth"), F.count(F.lit(1)).alias("positions"),
        *[F.sum(c).alias(name) for name, c in (("market_value", "_mv"), ("cost_basis", "cost_basis"), ("unrealized_pnl", "_pnl"))],
    )
    siblings = Window.partitionBy("depth", "account_id", *[F.when(F.col("depth") > i, F.col(columns[i - 1])) for i in (2, 3)])
    total = mart.agg(F.sum("_mv").alias("total"))
    parent = F.when(F.col("depth") <= 1, F.col("total")).otherwise(F.sum("market_value").over(siblings))
    level = F.element_at(F.array(*[F.lit(name) for name in ("portfolio", *LEVELS)]), F.col("depth") + 1)
    return with_one_row(sums, total).select(
        level.alias("level"), *columns, "positions", *[F.col(c).cast("double").alias(c) for c in ("market_value", "cost_basis", "unrealized_pnl")],
        safe_ratio(F.col("market_value"), parent, 100.0).alias("parent_percent"),
    )


# Expected-result SQL (DuckDB, default settings) of the drilldown.
PORTFOLIO_DRILLDOWN_SQL = """
WITH mart AS (SELECT * FROM (""" + PORTFOLIO_PERFORMANCE_SQL + """)),
sums AS (SELECT 4 - bit_count(GROUPING(account_id, sector, industry, symbol)) AS depth, account_id, sector, industry, symbol, COUNT(*) AS positions,
                SUM(market_value) AS mv, CAST(SUM(cost_basis) AS DOUBLE) AS cost_basis, SUM(unrealized_pnl) AS unrealized_pnl
         FROM mart GROUP BY ROLLUP (account_id, sector, industry, symbol))
SELECT ['portfolio', 'account', 'sector', 'industry', 'symbol'][c.depth + 1] AS level, c.account_id, c.sector, c.industry, c.symbol, c.positions,
       c.mv AS market_value, c.cost_basis, c.unrealized_pnl, CASE WHEN p.mv > 0 THEN c.mv / p.mv * 100 ELSE 0 END AS parent_percent
FROM sums c JOIN sums p ON p.depth = greatest(c.depth - 1, 0) AND (p.depth < 1 OR p.account_id IS NOT DISTINCT FROM c.account_id)
     AND (p.depth < 2 OR p.sector IS NOT DISTINCT FROM c.sector) AND (p.depth < 3 OR p.industry IS NOT DISTINCT FROM c.industry)
"""
