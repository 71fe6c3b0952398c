"""Band and label expressions of the valuation mart.

Thresholds are compared on exact decimals by cross-multiplying, so a share of
exactly 0.20 is never pushed over the line by a rounded division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import dec

# Size bands by cost: upper bounds (exclusive) and labels, smallest first.
SIZE_BANDS = (("1000", "Small"), ("10000", "Medium"), ("100000", "Large"))
SIZE_TOP = "Very Large"

# Concentration labels by share of the total value (strictly above the bound).
CONCENTRATION_HIGH, CONCENTRATION_MEDIUM, DIVERSIFIED = (
    "High Concentration",
    "Medium Concentration",
    "Diversified",
)

# Performance labels by return percentage (strictly above the bound), best first.
PERFORMANCE_BANDS = ((20, "Strong Performer"), (5, "Good Performer"), (-5, "Neutral"), (-20, "Underperformer"))
PERFORMANCE_BOTTOM = "Poor Performer"


def position_size(cost: Column) -> Column:
    """Band of shares x avg_cost; NULL falls through to the top band."""
    expr = None
    for bound, label in SIZE_BANDS:
        cond = cost < dec(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SIZE_TOP))


def concentration_risk(value: Column, total: Column) -> Column:
    """value / total > 0.20 High, > 0.10 Medium, else Diversified (total 0 too)."""
    return (
        F.when((total > 0) & (value * 5 > total), F.lit(CONCENTRATION_HIGH))
        .when((total > 0) & (value * 10 > total), F.lit(CONCENTRATION_MEDIUM))
        .otherwise(F.lit(DIVERSIFIED))
    )


def performance_category(pnl: Column, cost: Column) -> Column:
    """Label of pnl / cost x 100; the return is 0 unless cost > 0."""
    pnl_pct = F.when(cost > 0, pnl * 100).otherwise(dec("0"))
    base = F.when(cost > 0, cost).otherwise(dec("1"))
    # pnl / cost * 100 > b  <=>  pnl * 100 > b * cost   (cost > 0)
    expr = None
    for bound, label in PERFORMANCE_BANDS:
        cond = pnl_pct > base * bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(PERFORMANCE_BOTTOM))
