"""The five scored data-quality checks, their summary and the refresh gate.

Each raw table is scanned once: one fused aggregate per table computes every
count the checks need (partial aggregation, one row out). Each check is then
a projection of that one-row result into
``check_name, passed, accuracy, total_records, details``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import CORE_ACTIONS, DEFAULT, Settings
from ..functions.exprs import date_lit, dec, ts_lit
from ..functions.local import literal_frame, with_one_row

CHECK_DDL = "check_name string, passed boolean, accuracy double, total_records bigint, details map<string,double>"
RUN_DDL = CHECK_DDL + ", error string"

# Table each check reads, as logged in the quality history.
CHECK_TABLES = {
    "market_data_freshness": "raw_market_data",
    "price_validity": "raw_market_data",
    "portfolio_consistency": "raw_portfolio_holdings",
    "transaction_integrity": "raw_transactions",
    "data_completeness": "all_tables",
}


def _count(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def market_stats(market: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    ts, price = F.col("timestamp"), F.col("price")
    base2 = ts >= ts_lit(settings.midnight(2))
    base1 = ts >= ts_lit(settings.midnight(1))
    in_base1 = F.when(base1, price)
    # Every figure is about the last two days, so older files and row groups are never read.
    return market.where(base2).agg(
        _count(base2).alias("fresh_base"),
        _count(base2 & (ts >= ts_lit(settings.fresh_since))).alias("fresh_rows"),
        _count(base1).alias("validity_base"),
        _count(base1 & (price >= dec(settings.price_min)) & (price <= dec(settings.price_max))).alias("valid_rows"),
        _count(base1 & (price <= 0)).alias("nonpositive_rows"),
        F.avg(in_base1).cast("double").alias("avg_price"),
        F.min(in_base1).cast("double").alias("min_price"),
        F.max(in_base1).cast("double").alias("max_price"),
        _count(ts >= ts_lit(settings.midnight(0))).alias("today_rows"),
    )


def holdings_stats(holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    shares, cost = F.col("shares"), F.col("avg_cost")
    base = holdings.where(shares > 0)
    return base.agg(
        F.count(F.lit(1)).alias("held_rows"),
        _count(shares > 0).alias("positive_shares"),
        _count(cost > 0).alias("positive_costs"),
        F.count_distinct("symbol").alias("unique_symbols"),
        _count(shares * cost > dec(settings.large_position)).alias("large_positions"),
    )


def transaction_stats(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    d = F.col("transaction_date")
    year_base = d >= date_lit(settings.one_year_back)
    recent = d >= date_lit(settings.today - dt.timedelta(days=settings.recent_days))
    return transactions.where(year_base | recent).agg(
        _count(year_base).alias("year_rows"),
        _count(year_base & F.col("action").isin(*CORE_ACTIONS)).alias("valid_actions"),
        _count(year_base & (F.col("shares") > 0)).alias("positive_shares"),
        _count(year_base & (F.col("price") > 0)).alias("positive_prices"),
        _count(year_base & (d <= date_lit(settings.today))).alias("valid_dates"),
        _count(recent).alias("recent_rows"),
    )


def _pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double") * 100.0).otherwise(F.lit(0.0))


def _result(stats: DataFrame, name: str, accuracy: Column, total: Column, details: dict[str, Column], mark: float) -> DataFrame:
    pairs = []
    for key, value in details.items():
        pairs += [F.lit(key), F.coalesce(value.cast("double"), F.lit(0.0))]
    return stats.select(
        F.lit(name).alias("check_name"),
        (accuracy >= F.lit(mark)).alias("passed"),
        accuracy.alias("accuracy"),
        total.cast("bigint").alias("total_records"),
        F.create_map(*pairs).alias("details"),
    )


def freshness_check(stats: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    c = F.col
    return _result(
        stats,
        "market_data_freshness",
        _pct(c("fresh_rows"), c("fresh_base")),
        c("fresh_base"),
        {"fresh_records": c("fresh_rows"), "threshold_hours": F.lit(settings.freshness_hours)},
        settings.freshness_pass,
    )


def price_validity_check(stats: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    c = F.col
    return _result(
        stats,
        "price_validity",
        _pct(c("valid_rows"), c("validity_base")),
        c("validity_base"),
        {
            "valid_records": c("valid_rows"),
            "zero_negative_prices": c("nonpositive_rows"),
            "avg_price": c("avg_price"),
            "min_price": c("min_price"),
            "max_price": c("max_price"),
        },
        settings.price_validity_pass,
    )


def consistency_check(stats: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    c = F.col
    return _result(
        stats,
        "portfolio_consistency",
        _pct(c("positive_shares") + c("positive_costs"), c("held_rows") * 2),
        c("held_rows"),
        {
            "unique_symbols": c("unique_symbols"),
            "large_positions": c("large_positions"),
            "negative_shares": c("held_rows") - c("positive_shares"),
            "negative_costs": c("held_rows") - c("positive_costs"),
        },
        settings.consistency_pass,
    )


def integrity_check(stats: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    c = F.col
    parts = ("valid_actions", "positive_shares", "positive_prices", "valid_dates")
    return _result(
        stats,
        "transaction_integrity",
        _pct(sum((c(p) for p in parts), F.lit(0)), c("year_rows") * 4),
        c("year_rows"),
        {p: c(p) for p in parts},
        settings.integrity_pass,
    )


def completeness_check(market_s: DataFrame, holdings_s: DataFrame, tx_s: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Counts against minimums 1, 1 and 0; score = minimums met / 3 x 100."""
    c = F.col
    stats = with_one_row(
        with_one_row(market_s.select(c("today_rows").alias("market_data")), holdings_s.select(c("held_rows").alias("portfolio_holdings"))),
        tx_s.select(c("recent_rows").alias("transactions")),
    )
    minimums = {"market_data": 1, "portfolio_holdings": 1, "transactions": 0}
    met = sum((F.when(c(k) >= m, 1).otherwise(0) for k, m in minimums.items()), F.lit(0))
    return _result(
        stats,
        "data_completeness",
        met.cast("double") * 100.0 / 3.0,
        c("market_data") + c("portfolio_holdings") + c("transactions"),
        {k: c(k) for k in minimums},
        settings.completeness_pass,
    )


def run_all_checks(
    market: DataFrame, holdings: DataFrame, transactions: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """The five checks as five rows; a check that raises becomes a failed row with its message.

    Each table's one-row statistics are computed once (three scans in all);
    the checks then run over those single rows, so a failing table only fails
    the checks that read it.
    """
    spark: SparkSession = market.sparkSession
    tables = {"market": (market_stats, market), "holdings": (holdings_stats, holdings), "transactions": (transaction_stats, transactions)}
    stats: dict[str, DataFrame | Exception] = {}
    for key, (summarise, rows) in tables.items():
        try:
            frame = summarise(rows, settings)  # fails here if a column is missing
            row = frame.collect()[0]  # a single aggregate row
            stats[key] = literal_frame(spark, [row], frame.schema)
        except Exception as exc:  # the check reports the failure instead of stopping the run
            stats[key] = exc
    builders = [
        ("market_data_freshness", ("market",), lambda m: freshness_check(m, settings)),
        ("price_validity", ("market",), lambda m: price_validity_check(m, settings)),
        ("portfolio_consistency", ("holdings",), lambda h: consistency_check(h, settings)),
        ("transaction_integrity", ("transactions",), lambda t: integrity_check(t, settings)),
        ("data_completeness", ("market", "holdings", "transactions"), lambda m, h, t: completeness_check(m, h, t, settings)),
    ]
    if not any(isinstance(v, Exception) for v in stats.values()):
        # Normal case: the five projections of the one-row statistics in one job.
        try:
            union = None
            for _, needs, build in builders:
                frame = build(*[stats[n] for n in needs]).withColumn("error", F.lit(None).cast("string"))
                union = frame if union is None else union.unionByName(frame)
            rows = [(r.check_name, r.passed, r.accuracy, r.total_records, dict(r.details), None) for r in union.collect()]
            return literal_frame(spark, rows, StructType.fromDDL(RUN_DDL))
        except Exception:  # fall back to one check at a time to isolate the failure
            pass
    rows = []
    for name, needs, build in builders:
        errors = [stats[n] for n in needs if isinstance(stats[n], Exception)]
        try:
            if errors:
                raise errors[0]
            r = build(*[stats[n] for n in needs]).collect()[0]
            rows.append((r.check_name, r.passed, r.accuracy, r.total_records, dict(r.details), None))
        except Exception as exc:  # the check reports the failure instead of stopping the run
            rows.append((name, False, 0.0, 0, {}, str(exc) or type(exc).__name__))
    return literal_frame(spark, rows, StructType.fromDDL(RUN_DDL))


def quality_summary(checks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """overall_score = passed checks / checks x 100; the gate needs ``gate_score``."""
    passed = F.count_if(F.coalesce(F.col("passed"), F.lit(False)))
    total = F.count(F.lit(1))
    return checks.agg(total.cast("int").alias("total_checks"), passed.cast("int").alias("passed_checks")).select(
        "total_checks",
        "passed_checks",
        (F.col("total_checks") - F.col("passed_checks")).cast("int").alias("failed_checks"),
        F.when(F.col("total_checks") > 0, F.col("passed_checks") * 100.0 / F.col("total_checks"))
        .otherwise(F.lit(0.0))
        .alias("overall_score"),
    ).withColumn("gate_passed", F.col("overall_score") >= F.lit(settings.gate_score))
