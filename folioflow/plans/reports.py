"""Report jobs: what a dashboard reads from the mart and the quality history.

Each job takes ``(spark, folder)`` plus keyword parameters and returns a
DataFrame; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import ntz_lit, ratio_to_tenths, title_words, ts_lit
from ..functions.local import with_one_row
from ..operators import accounts as A
from ..operators import holdings as H
from ..operators import prices as P
from ..operators import returns as R
from ..operators import splits as S
from ..operators import transactions as T
from ..operators import valuation as V
from ..operators.drift import keep_daily_summaries, price_change_drift
from ..operators.drilldown import portfolio_drilldown
from ..operators.gaps import missing_price_days
from ..operators.invested import money_weighted_returns
from ..operators.trades import trades_against_market
from ..session import work_dir
from ..sources.tables import Tables, query_tables
from ..storage import first_per_key

# ---------------------------------------------------------------- mart readers


def _mart(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    """The mart with its exact value columns, so report sums are exact."""
    t = Tables(spark, folder)
    return V.portfolio_performance(t.market, t.holdings, settings, keep_exact=True)


def _exact_sum(mart: DataFrame, exact: str, shown: str):
    """Sum of a value column: of its exact decimal form when the mart carries it,
    so the total does not depend on the order rows are added in."""
    return F.sum(exact).cast("double") if exact in mart.columns else F.sum(shown)


def portfolio_kpis(mart: DataFrame, show_all: bool = True, min_value: float = 0.0) -> DataFrame:
    rows = mart if show_all else mart.where(F.col("market_value") >= F.lit(float(min_value)))
    total_cost = F.coalesce(F.sum("cost_basis"), F.lit(0)).cast("double")
    return rows.agg(
        F.coalesce(_exact_sum(mart, "_mv", "market_value"), F.lit(0.0)).alias("total_value"),
        F.coalesce(_exact_sum(mart, "_pnl", "unrealized_pnl"), F.lit(0.0)).alias("total_pnl"),
        total_cost.alias("total_cost"),
        F.avg("return_percentage").alias("avg_return"),
        F.count(F.lit(1)).alias("position_count"),
    ).select(
        "total_value",
        "total_pnl",
        "total_cost",
        F.when(F.col("total_cost") > 0, F.col("total_pnl") / F.col("total_cost") * 100.0).otherwise(F.lit(0.0)).alias("overall_return"),
        "avg_return",
        "position_count",
    )


def sector_allocation(mart: DataFrame) -> DataFrame:
    return (
        mart.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            _exact_sum(mart, "_mv", "market_value").alias("total_value"),
            F.count(F.lit(1)).alias("holdings_count"),
            F.avg("return_percentage").alias("avg_return"),
        )
        .orderBy(F.col("total_value").desc(), "sector")
    )


def positions_by_return(mart: DataFrame) -> DataFrame:
    return mart.select("account_id", "symbol", "return_percentage", "market_value", "performance_category").orderBy(
        F.col("return_percentage").asc_nulls_last()
    )


def positions_by_value(mart: DataFrame) -> DataFrame:
    """The mart listed largest market value first, as the positions table shows it."""
    return mart.select(*V.MART_COLUMNS).orderBy(F.col("market_value").desc_nulls_first(), "account_id", "symbol")


def symbol_allocation(market: DataFrame, holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Market value per symbol across all accounts and its share of the book.

    Sums the exact position values per symbol (an aggregate with map-side
    combine, so a symbol held by many accounts is no hot spot), then divides
    by the one-row book total.
    """
    mart = V.portfolio_performance(market, holdings, settings, keep_exact=True)
    per_symbol = mart.groupBy("symbol").agg(F.sum("_mv").alias("_value"), F.count(F.lit(1)).alias("positions"))
    total = per_symbol.agg(F.sum("_value").alias("_total"))
    return (
        with_one_row(per_symbol, total)
        .select(
            "symbol",
            F.col("_value").cast("double").alias("total_value"),
            F.when(F.col("_total") > 0, (F.col("_value").cast("double") / F.col("_total").cast("double")) * 100.0)
            .otherwise(F.lit(0.0))
            .alias("allocation_percentage"),
            "positions",
            F.col("_value").alias("_order"),
        )
        .orderBy(F.col("_order").desc(), "symbol")
        .drop("_order")
    )


def sector_report(sectors: DataFrame) -> DataFrame:
    """Display form of the sector allocation: value to whole units, mean return to one place (half to even)."""
    return sectors.select(
        "sector",
        F.bround("total_value", 0).alias("total_value"),
        "holdings_count",
        F.bround("avg_return", 1).alias("avg_return"),
    ).orderBy(F.col("total_value").desc(), "sector")


def transaction_report(summary: DataFrame) -> DataFrame:
    """Display form of the recent trading summary: shares and mean price to two places (half to even)."""
    return summary.select(
        "symbol",
        "action",
        F.bround("total_shares", 2).cast("double").alias("total_shares"),
        F.bround("avg_price", 2).alias("avg_price"),
        "transaction_count",
        "last_transaction",
    ).orderBy(F.col("last_transaction").desc(), "symbol", "action")


def buy_sell_summary(summary: DataFrame) -> DataFrame:
    """The buying and the selling rows of the recent trading summary, side by side.

    Actions match exactly, so 'buy' or ' SELL' rows stay out; each side keeps
    the summary's newest-first order.
    """
    return summary.where(F.col("action").isin("BUY", "SELL")).orderBy("action", F.col("last_transaction").desc(), "symbol")


def last_update(holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The valuation instant if there is any position to value, else NULL.

    All rows of the mart carry that instant, so no price is read.
    """
    return V.valuation_positions(holdings).limit(1).agg(F.max(ts_lit(settings.as_of)).alias("last_update"))


def positions_report(market: DataFrame, holdings: DataFrame, settings: Settings = DEFAULT, by_account: bool = False) -> DataFrame:
    """Display form of the mart, rounded half to even from the exact values, largest position first.

    ``by_account`` lists account after account, with allocation and
    concentration within each.
    """
    mart = V.portfolio_performance(market, holdings, settings, group_by=["account_id"] if by_account else None, keep_exact=True)
    order = [F.col("account_id")] if by_account else []

    return mart.select(
        "account_id",
        "symbol",
        F.bround("shares", 2).cast("double").alias("shares"),
        F.bround("avg_cost", 2).cast("double").alias("avg_cost"),
        F.bround("current_price", 2).cast("double").alias("current_price"),
        F.bround("_mv", 0).cast("double").alias("market_value"),
        F.bround("_pnl", 0).cast("double").alias("unrealized_pnl"),
        ratio_to_tenths(F.col("_pnl"), F.col("cost_basis")).alias("return_percentage"),
        ratio_to_tenths(F.col("_mv"), F.col("_total_mv")).alias("allocation_percentage"),
        "performance_category",
        "concentration_risk",
        F.col("_mv").alias("_order"),
    ).orderBy(*order, F.col("_order").desc()).drop("_order")


# ---------------------------------------------------------------- quality history


def quality_window(history: DataFrame, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Rows checked since midnight of today - days (timestamps without zone)."""
    n = settings.history_days if days is None else days
    since = dt.datetime.combine(settings.today - dt.timedelta(days=n), dt.time())
    return history.where(F.col("check_timestamp") >= ntz_lit(since))


def quality_history(history: DataFrame, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    return quality_window(history, settings, days).orderBy(F.col("check_timestamp").desc(), F.col("id").desc())


def mean_quality(history: DataFrame, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    return quality_window(history, settings, days).agg(
        F.avg(F.col("accuracy_percentage").cast("double")).alias("mean_accuracy"),
        F.count(F.lit(1)).alias("checks"),
    )


def latest_quality_results(history: DataFrame, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Newest result per check name (ties to the larger id), NULLs kept."""
    payload = ["table_name", "check_result", "accuracy_percentage", "total_records"]
    return P.newest_per_key(
        quality_window(history, settings, days), ["check_name"], ["check_timestamp", *payload], order=("check_timestamp", "id")
    ).select("check_name", *payload, "check_timestamp")


def quality_report(history: DataFrame, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    latest = latest_quality_results(history, settings, days)
    return latest.select(
        title_words(F.col("check_name")).alias("check"),
        F.when(F.col("check_result"), F.lit("Pass")).when(~F.col("check_result"), F.lit("Fail")).alias("result"),
        F.bround("accuracy_percentage", 1).cast("double").alias("accuracy"),
        "total_records",
        F.col("check_timestamp").alias("checked_at"),
    )


def quality_history_report(history: DataFrame, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Display form of the whole history window: Pass or Fail, accuracy to one place (half to even), newest first."""
    return quality_window(history, settings, days).select(
        "check_name",
        F.when(F.col("check_result"), F.lit("Pass")).when(~F.col("check_result"), F.lit("Fail")).alias("check_result"),
        F.bround("accuracy_percentage", 1).cast("double").alias("accuracy_percentage"),
        "total_records",
        "check_timestamp",
        F.col("id").alias("_id"),
    ).orderBy(F.col("check_timestamp").desc(), F.col("_id").desc()).drop("_id")


def refresh_health(runs: DataFrame) -> DataFrame:
    """One row per job and task of the run log; runs without a task form one task of their job."""
    task = ["dag_id", "task_id"]
    ok, failed = F.col("status") == "SUCCESS", F.col("status") == "FAILED"
    took = "(end_time - start_time)"
    seconds = F.expr(f"extract(DAY FROM {took}) * 86400 + extract(HOUR FROM {took}) * 3600 + extract(MINUTE FROM {took}) * 60 + extract(SECOND FROM {took})")
    counted = runs.groupBy(*task).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("status") == "SKIPPED").alias("skipped"),
        F.max(F.struct("start_time", "id", "status")).getField("status").alias("last_status"),
        F.max(F.when(ok, F.col("start_time"))).alias("last_success"),
        F.avg(F.when(ok, seconds.cast("double"))).alias("mean_seconds"),
    )
    # A struct around a NULL task is itself not NULL, so those rows join too.
    key = F.struct(*task)
    last = counted.select(key.alias("_task"), F.col("last_success").alias("_last"))
    since = runs.where(failed).withColumn("_task", key).join(last, "_task").where(F.col("_last").isNull() | (F.col("start_time") > F.col("_last")))
    since = since.groupBy("_task").agg(F.count(F.lit(1)).alias("failures_since"))
    ended = F.col("succeeded") + F.col("failed")
    hundredths = F.call_function("div", F.col("succeeded") * 20000 + ended, ended * 2)  # half up
    return counted.withColumn("_task", key).join(since, "_task", "left").select(
        *task, "runs", "succeeded", "failed", "skipped",
        F.when(ended > 0, hundredths.cast("decimal(5,0)") / 100).otherwise(F.lit(0)).cast("decimal(5,2)").alias("success_percent"),
        "last_status", "last_success",
        F.coalesce("failures_since", F.lit(0)).alias("failures_since"),
        "mean_seconds",
    )


# ---------------------------------------------------------------- jobs


def portfolio_totals_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Total value, cost and unrealized profit across all accounts."""
    t = Tables(spark, folder)
    mart = V.portfolio_performance(t.market, t.holdings, settings, keep_exact=True)
    return mart.agg(
        F.coalesce(F.sum("_mv"), F.lit(0)).cast("double").alias("total_portfolio_value"),
        F.coalesce(F.sum("cost_basis"), F.lit(0)).cast("double").alias("total_cost_basis"),
        F.coalesce(F.sum("_pnl"), F.lit(0)).cast("double").alias("total_unrealized_pnl"),
    )


def portfolio_kpis_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, show_all: bool = True, min_value: float = 0.0) -> DataFrame:
    """Headline figures of the valued book, optionally over positions above a minimum value."""
    return portfolio_kpis(_mart(spark, folder, settings), show_all, min_value)


def sector_allocation_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Value, position count and mean return per sector, largest first."""
    return sector_allocation(_mart(spark, folder, settings))


def positions_by_return_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Valued positions from worst to best return."""
    return positions_by_return(_mart(spark, folder, settings))


def positions_by_value_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Valued positions, largest market value first."""
    return positions_by_value(_mart(spark, folder, settings))


def symbol_allocation_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Market value per symbol across all accounts and its share of the book."""
    t = Tables(spark, folder)
    return symbol_allocation(t.market, t.holdings, settings)


def sector_report_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Sector allocation rounded for display."""
    return sector_report(sector_allocation(_mart(spark, folder, settings)))


def transaction_report_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recent trading summary rounded for display."""
    return transaction_report(T.transaction_summary(Tables(spark, folder).transactions, settings))


def quality_history_report_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Quality history of the last days rounded and labelled for display."""
    return quality_history_report(Tables(spark, folder).data_quality_checks, settings, days)


def buy_sell_summary_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Buying and selling rows of the recent trading summary."""
    return buy_sell_summary(T.transaction_summary(Tables(spark, folder).transactions, settings))


def last_update_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Time of the last valuation."""
    return last_update(Tables(spark, folder).holdings, settings)


def positions_report_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Display form of the valued positions, rounded from exact values, largest first."""
    t = Tables(spark, folder)
    return positions_report(t.market, t.holdings, settings)


def positions_report_by_account_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Display form of each account's valued positions, for its statement."""
    t = Tables(spark, folder)
    return positions_report(t.market, t.holdings, settings, by_account=True)


PRICE_HISTORY = """
SELECT id, symbol, timestamp, price, open_price, high_price, low_price, close_price, volume, source, created_at
FROM raw_market_data
WHERE symbol = :symbol
  AND timestamp >= timestamp_seconds(86400L * unix_date(:start_date))
  AND timestamp < timestamp_seconds(86400L * (unix_date(:end_date) + 1))
ORDER BY timestamp, created_at, id
"""


def price_history_job(
    spark: SparkSession, folder: str, symbol: str = "QXT", start_date: dt.date = dt.date(2025, 1, 1), end_date: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """One symbol's prices between two UTC dates, both included, oldest first."""
    return query_tables(spark, folder, PRICE_HISTORY, {"symbol": symbol, "start_date": start_date, "end_date": end_date})


def reconcile_holdings_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Shares each account holds against the shares its transactions add up to."""
    t = Tables(spark, folder)
    return H.reconcile_holdings(t.holdings, t.transactions, settings)


def refresh_health_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Success rate, last success, failures since then and usual duration of each task."""
    return refresh_health(Tables(spark, folder).job_runs)


def transaction_summary_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recent trading per symbol and action over the raw rows of the last 30 days."""
    return T.transaction_summary(Tables(spark, folder).transactions, settings)


def active_symbols_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Symbols currently held with positive shares (the fallback list when none are)."""
    return H.active_symbols(Tables(spark, folder).holdings, settings)


def quality_history_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Quality-check history of the last days, newest first."""
    return quality_history(Tables(spark, folder).data_quality_checks, settings, days)


def mean_quality_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Mean accuracy of the checks logged in the last days."""
    return mean_quality(Tables(spark, folder).data_quality_checks, settings, days)


def latest_quality_results_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Most recent logged result of each check within the history window."""
    return latest_quality_results(Tables(spark, folder).data_quality_checks, settings, days)


def quality_report_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Display form of the latest result per check: readable name, Pass or Fail, rounded accuracy."""
    return quality_report(Tables(spark, folder).data_quality_checks, settings, days)


# ---------------------------------------------------------------- row-level views


def valid_prices_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Price rows usable for valuation: strictly inside the valid range and within the lookback."""
    return P.valid_prices(Tables(spark, folder).market, settings)


def price_flags_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Freshness and volume flags of every price row."""
    return P.price_flags(Tables(spark, folder).market, settings)


def latest_market_prices_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Newest raw price row per symbol, any age or price."""
    return P.latest_market_prices(Tables(spark, folder).market, settings)


def latest_fresh_prices_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Newest valid price per symbol if fresh, with its change from the previous valid price."""
    return P.latest_fresh_prices(Tables(spark, folder).market, settings)


def cost_basis_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored cost basis of every holding: shares times average cost, rounded to cents."""
    return H.cost_basis(Tables(spark, folder).holdings)


def holding_flags_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Held positions flagged for validity and large size, with their unrounded cost."""
    return H.holding_flags(Tables(spark, folder).holdings, settings)


def position_size_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Size band of every holding by its cost."""
    return H.position_size(Tables(spark, folder).holdings)


def total_amount_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored total of every transaction: gross value with fees added or subtracted by action."""
    return T.total_amount(Tables(spark, folder).transactions)


def net_flows_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Signed cash and share flow of each buy and sell."""
    return T.net_flows(Tables(spark, folder).transactions)


def transaction_flags_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Staged transactions flagged for date and amount validity (flagged rows are kept)."""
    return T.transaction_flags(Tables(spark, folder).transactions, settings)


# ---------------------------------------------------------------- returns


def daily_closes_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily close and daily return per symbol from the last valid price of each UTC day."""
    return P.daily_closes(Tables(spark, folder).market, settings).select("symbol", "trade_date", "close", "daily_return")


def time_weighted_return_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """Compounded return per symbol over a date window."""
    closes = P.daily_closes(Tables(spark, folder).market, settings)
    return R.time_weighted_return(closes, start_date, end_date)


def portfolio_daily_returns_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Value-weighted daily return of each account from its held symbols' returns."""
    t = Tables(spark, folder)
    return R.portfolio_daily_returns(t.holdings, P.daily_closes(t.market, settings))


def sharpe_ratio_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Annualised Sharpe ratio of each account from its daily returns."""
    return R.sharpe_ratio(portfolio_daily_returns_job(spark, folder, settings), settings)


def alpha_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each account's compounded return minus the benchmark's over their shared dates."""
    t = Tables(spark, folder)
    daily = R.portfolio_daily_returns(t.holdings, P.daily_closes(t.market, settings))
    return R.alpha(daily, P.benchmark_returns(t.raw_benchmark_data, settings))


def account_risk_report_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Risk figures of each account from its daily returns."""
    returns = P.benchmark_returns(Tables(spark, folder).raw_benchmark_data, settings)
    return R.account_risk(portfolio_daily_returns_job(spark, folder, settings), returns)


def realized_gains_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Profit of each account on the shares it sold, per symbol and year, oldest purchases first."""
    return A.realized_gains(Tables(spark, folder).transactions, settings)


def account_statements_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, year: int = 2025) -> DataFrame:
    """Monthly statement of every account for one year."""
    t = Tables(spark, folder)
    return A.account_statements(t.holdings, t.transactions, P.daily_closes(t.market, settings), year, settings)


def trades_against_market_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every purchase and sale against the last market price before its day."""
    t = Tables(spark, folder)
    return trades_against_market(t.transactions, P.daily_closes(t.market, settings))


def money_weighted_returns_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, year: int = 2025) -> DataFrame:
    """Yearly return of each account on the money invested, given when it went in and out."""
    t = Tables(spark, folder)
    return money_weighted_returns(t.holdings, t.transactions, P.daily_closes(t.market, settings), year, settings)


def holdings_history_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Shares of every account on any day, as periods."""
    t = Tables(spark, folder)
    return S.holdings_history(H.held(t.holdings), T.counted_rows(t.transactions, settings))


def restated_account_values_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, year: int = 2025) -> DataFrame:
    """Account values at past month ends as reported then and as known now."""
    t = Tables(spark, folder)
    return A.restated_account_values(t.market, t.holdings, t.transactions, year, settings)


def risk_contributions_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each symbol's part in its account's volatility."""
    t = Tables(spark, folder)
    return R.risk_contributions(t.holdings, P.daily_closes(t.market, settings), settings)


def indicator_sensitivity_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """How each account's return moves with economic indicators, by their first publications."""
    published = first_per_key(Tables(spark, folder).raw_economic_indicators, ["indicator_name", "indicator_date"], ["created_at", "id"])
    return R.indicator_sensitivity(portfolio_daily_returns_job(spark, folder, settings), published, settings)


def missing_price_days_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Periods for which a held symbol has no price, as the work list of a backfill."""
    t = Tables(spark, folder)
    return missing_price_days(t.market, t.holdings, settings)


def portfolio_drilldown_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Subtotals of the valued portfolio by account, sector, industry and symbol."""
    t = Tables(spark, folder)
    return portfolio_drilldown(V.portfolio_performance(t.market, t.holdings, settings, keep_exact=True))


def price_change_drift_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """How far each month's daily price changes depart from all earlier ones; goes on with the daily summaries in ``root``."""
    return price_change_drift(keep_daily_summaries(Tables(spark, folder).market, root or work_dir(spark, "price_changes"), settings))


# Expected-result SQL (DuckDB, default settings) stating what each report returns.
_HISTORY_WINDOW = "FROM data_quality_checks WHERE check_timestamp >= TIMESTAMP '2025-12-24 00:00:00'"

QUALITY_HISTORY_SQL = "SELECT * " + _HISTORY_WINDOW + " ORDER BY check_timestamp DESC, id DESC"

MEAN_QUALITY_SQL = "SELECT AVG(CAST(accuracy_percentage AS DOUBLE)) AS mean_accuracy, COUNT(*) AS checks " + _HISTORY_WINDOW

LATEST_QUALITY_RESULTS_SQL = (
    "SELECT check_name, table_name, check_result, accuracy_percentage, total_records, check_timestamp FROM ("
    "SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY check_timestamp DESC, id DESC) AS rn "
    + _HISTORY_WINDOW
    + ") WHERE rn = 1"
)

QUALITY_REPORT_SQL = (
    "SELECT array_to_string(list_transform(string_split(lower(check_name), '_'), lambda w: upper(w[1]) || w[2:]), ' ') AS \"check\", "
    "CASE WHEN check_result THEN 'Pass' WHEN NOT check_result THEN 'Fail' END AS result, "
    "CAST(round_even(accuracy_percentage, 1) AS DOUBLE) AS accuracy, total_records, check_timestamp AS checked_at FROM ("
    + LATEST_QUALITY_RESULTS_SQL
    + ")"
)

_MART = "(" + V.PORTFOLIO_PERFORMANCE_SQL + ") mart"

PORTFOLIO_TOTALS_SQL = (
    "SELECT COALESCE(SUM(market_value), 0) AS total_portfolio_value, COALESCE(CAST(SUM(cost_basis) AS DOUBLE), 0) AS total_cost_basis, "
    "COALESCE(SUM(unrealized_pnl), 0) AS total_unrealized_pnl FROM " + _MART
)

PORTFOLIO_KPIS_SQL = (
    "SELECT total_value, total_pnl, total_cost, CASE WHEN total_cost > 0 THEN total_pnl / total_cost * 100 ELSE 0.0 END AS overall_return, "
    "avg_return, position_count FROM (SELECT COALESCE(SUM(market_value), 0.0) AS total_value, COALESCE(SUM(unrealized_pnl), 0.0) AS total_pnl, "
    "COALESCE(CAST(SUM(cost_basis) AS DOUBLE), 0.0) AS total_cost, AVG(return_percentage) AS avg_return, COUNT(*) AS position_count FROM "
    + _MART
    + ")"
)

SECTOR_ALLOCATION_SQL = (
    "SELECT sector, SUM(market_value) AS total_value, COUNT(*) AS holdings_count, AVG(return_percentage) AS avg_return FROM "
    + _MART
    + " WHERE sector IS NOT NULL GROUP BY sector ORDER BY total_value DESC"
)

POSITIONS_BY_RETURN_SQL = (
    "SELECT account_id, symbol, return_percentage, market_value, performance_category FROM " + _MART + " ORDER BY return_percentage ASC NULLS LAST"
)

LAST_UPDATE_SQL = "SELECT MAX(analysis_timestamp) AS last_update FROM " + _MART

TIME_WEIGHTED_RETURN_SQL = (
    "SELECT symbol, MIN(trade_date) AS first_date, MAX(trade_date) AS last_date, COUNT(daily_return) AS days, "
    "COALESCE(exp(SUM(ln(1 + daily_return))) - 1, 0.0) AS twr FROM (" + P.DAILY_CLOSES_SQL + ") GROUP BY symbol"
)

PORTFOLIO_DAILY_RETURNS_SQL = (
    "WITH closes AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM ("
    + P.DAILY_CLOSES_SQL
    + ")), pos AS (SELECT account_id, symbol, SUM(shares) AS shares FROM raw_portfolio_holdings "
    "WHERE shares > 0 AND avg_cost > 0 GROUP BY account_id, symbol), "
    "w AS (SELECT account_id, trade_date, CAST(pos.shares AS DOUBLE) * CAST(prev_close AS DOUBLE) AS weight, daily_return "
    "FROM pos JOIN closes USING (symbol) WHERE daily_return IS NOT NULL) "
    "SELECT account_id, trade_date, CASE WHEN SUM(weight) <> 0 THEN SUM(weight * daily_return) / SUM(weight) END AS daily_return, "
    "COUNT(*) AS positions FROM w GROUP BY account_id, trade_date"
)

SHARPE_RATIO_SQL = (
    "SELECT account_id, COUNT(daily_return) AS days, AVG(daily_return) AS mean_daily_return, "
    "CASE WHEN COUNT(daily_return) >= 2 THEN sqrt(252) * stddev_samp(daily_return) END AS volatility, "
    "CASE WHEN COUNT(daily_return) >= 2 AND stddev_samp(daily_return) <> 0 THEN (252 * AVG(daily_return) - 0.05) / (sqrt(252) * stddev_samp(daily_return)) END AS sharpe_ratio "
    "FROM (" + PORTFOLIO_DAILY_RETURNS_SQL + ") WHERE daily_return IS NOT NULL GROUP BY account_id"
)

_BENCHMARK_SQL = """
SELECT trade_date, CAST(price AS DOUBLE) / CAST(lag(price) OVER (ORDER BY trade_date) AS DOUBLE) - 1 AS benchmark_return FROM (
  SELECT price, CAST(timezone('UTC', "timestamp") AS DATE) AS trade_date,
         row_number() OVER (PARTITION BY CAST(timezone('UTC', "timestamp") AS DATE) ORDER BY "timestamp" DESC, created_at DESC, id DESC) AS rn
  FROM raw_benchmark_data WHERE symbol = 'SPY' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
) WHERE rn = 1
"""

ALPHA_SQL = (
    "WITH p AS (" + PORTFOLIO_DAILY_RETURNS_SQL + "), b AS (SELECT * FROM (" + _BENCHMARK_SQL + ") WHERE benchmark_return IS NOT NULL) "
    "SELECT account_id, COUNT(*) AS shared_days, exp(SUM(ln(1 + daily_return))) - 1 AS portfolio_return, "
    "exp(SUM(ln(1 + benchmark_return))) - 1 AS benchmark_return, "
    "(exp(SUM(ln(1 + daily_return))) - 1) - (exp(SUM(ln(1 + benchmark_return))) - 1) AS alpha "
    "FROM p JOIN b USING (trade_date) WHERE daily_return IS NOT NULL GROUP BY account_id"
)

ACCOUNT_RISK_SQL = (
    "WITH p AS (" + PORTFOLIO_DAILY_RETURNS_SQL + "), b AS (" + _BENCHMARK_SQL + "), "
    "i AS (SELECT *, product(1 + daily_return) OVER (PARTITION BY account_id ORDER BY trade_date) AS index FROM p WHERE daily_return IS NOT NULL), "
    "l AS (SELECT *, index / greatest(1, MAX(index) OVER (PARTITION BY account_id ORDER BY trade_date)) - 1 AS loss FROM i) "
    "SELECT account_id, COUNT(*) AS days, MIN(loss) AS max_drawdown, CASE WHEN MIN(loss) < 0 THEN arg_min(trade_date, (loss, trade_date)) END AS trough_date, "
    "-quantile_cont(daily_return, 0.05) AS value_at_risk, "
    "CASE WHEN COUNT(benchmark_return) > 1 AND var_samp(benchmark_return) > 0 "
    "THEN covar_samp(daily_return, benchmark_return) / var_samp(benchmark_return) END AS beta "
    "FROM l LEFT JOIN b USING (trade_date) GROUP BY account_id"
)

_POSITIONS_SQL = (
    "SELECT account_id, symbol, CAST(round_even(shares, 2) AS DOUBLE) AS shares, CAST(round_even(avg_cost, 2) AS DOUBLE) AS avg_cost, "
    "CAST(round_even(CAST(current_price AS DECIMAL(19,4)), 2) AS DOUBLE) AS current_price, "
    "CAST(round_even(mv, 0) AS DOUBLE) AS market_value, CAST(round_even(pnl, 0) AS DOUBLE) AS unrealized_pnl, "
    "CASE WHEN cost_basis > 0 THEN round_even(CAST(pnl * 100 AS DOUBLE) / CAST(cost_basis AS DOUBLE), 1) ELSE 0.0 END AS return_percentage, "
    "CASE WHEN t_mv > 0 THEN round_even(CAST(mv * 100 AS DOUBLE) / CAST(t_mv AS DOUBLE), 1) ELSE 0.0 END AS allocation_percentage, "
    "CASE WHEN cost_basis > 0 AND pnl * 100 > 20 * cost_basis THEN 'Strong Performer' "
    "WHEN cost_basis > 0 AND pnl * 100 > 5 * cost_basis THEN 'Good Performer' "
    "WHEN cost_basis <= 0 OR pnl * 100 > -5 * cost_basis THEN 'Neutral' "
    "WHEN pnl * 100 > -20 * cost_basis THEN 'Underperformer' ELSE 'Poor Performer' END AS performance_category, "
    "CASE WHEN t_mv > 0 AND mv * 5 > t_mv THEN 'High Concentration' WHEN t_mv > 0 AND mv * 10 > t_mv THEN 'Medium Concentration' "
    "ELSE 'Diversified' END AS concentration_risk "
)

POSITIONS_REPORT_SQL = (
    "WITH" + V._QUOTES_SQL + ", totals AS (SELECT SUM(mv) AS t_mv FROM valued) " + _POSITIONS_SQL + "FROM valued CROSS JOIN totals ORDER BY mv DESC"
)

POSITIONS_REPORT_BY_ACCOUNT_SQL = (
    "WITH" + V._QUOTES_SQL + ", totals AS (SELECT account_id, SUM(mv) AS t_mv FROM valued GROUP BY account_id) "
    + _POSITIONS_SQL
    + "FROM valued JOIN totals USING (account_id) ORDER BY account_id, mv DESC"
)

PRICE_HISTORY_SQL = """
SELECT id, symbol, "timestamp", price, open_price, high_price, low_price, close_price, volume, source, created_at FROM raw_market_data
WHERE symbol = 'QXT' AND CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
ORDER BY "timestamp", created_at, id
"""

REFRESH_HEALTH_SQL = """
WITH last AS (SELECT dag_id, task_id, MAX(start_time) FILTER (status = 'SUCCESS') AS last_success FROM job_runs GROUP BY ALL)
SELECT r.dag_id, r.task_id, COUNT(*) AS runs, COUNT(*) FILTER (status = 'SUCCESS') AS succeeded, COUNT(*) FILTER (status = 'FAILED') AS failed,
       COUNT(*) FILTER (status = 'SKIPPED') AS skipped,
       CAST(COALESCE(ROUND(CAST(100.0 * succeeded AS DECIMAL(20,6)) / NULLIF(succeeded + failed, 0), 2), 0) AS DECIMAL(5,2)) AS success_percent,
       arg_max(status, (start_time, id)) AS last_status, ANY_VALUE(last_success) AS last_success,
       COUNT(*) FILTER (status = 'FAILED' AND (last_success IS NULL OR start_time > last_success)) AS failures_since,
       AVG(epoch_us(end_time - start_time) / 1e6) FILTER (status = 'SUCCESS') AS mean_seconds
FROM job_runs r JOIN last l ON r.dag_id = l.dag_id AND r.task_id IS NOT DISTINCT FROM l.task_id GROUP BY r.dag_id, r.task_id
"""

POSITIONS_BY_VALUE_SQL = "SELECT * FROM " + _MART + " ORDER BY market_value DESC NULLS FIRST"

BUY_SELL_SUMMARY_SQL = "SELECT * FROM (" + T.TRANSACTION_SUMMARY_SQL + ") WHERE action IN ('BUY', 'SELL')"

SYMBOL_ALLOCATION_SQL = (
    "WITH" + V._QUOTES_SQL + ", s AS (SELECT symbol, SUM(mv) AS v, COUNT(*) AS positions FROM valued GROUP BY symbol), "
    "t AS (SELECT SUM(v) AS total FROM s) "
    "SELECT symbol, CAST(v AS DOUBLE) AS total_value, CASE WHEN total > 0 THEN CAST(v AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0.0 END "
    "AS allocation_percentage, positions FROM s CROSS JOIN t ORDER BY v DESC, symbol"
)

SECTOR_REPORT_SQL = (
    "SELECT sector, round_even(total_value, 0) AS total_value, holdings_count, round_even(avg_return, 1) AS avg_return "
    "FROM (" + SECTOR_ALLOCATION_SQL + ") ORDER BY total_value DESC"
)

TRANSACTION_REPORT_SQL = (
    "SELECT symbol, action, CAST(round_even(total_shares, 2) AS DOUBLE) AS total_shares, round_even(avg_price, 2) AS avg_price, "
    "transaction_count, last_transaction FROM (" + T.TRANSACTION_SUMMARY_SQL + ")"
)

QUALITY_HISTORY_REPORT_SQL = (
    "SELECT check_name, CASE WHEN check_result THEN 'Pass' WHEN NOT check_result THEN 'Fail' END AS check_result, "
    "CAST(round_even(accuracy_percentage, 1) AS DOUBLE) AS accuracy_percentage, total_records, check_timestamp "
    + _HISTORY_WINDOW
    + " ORDER BY check_timestamp DESC, id DESC"
)

# The parts of each account's daily return by symbol; dates without a return of the symbol count as 0.
RISK_CONTRIBUTIONS_SQL = (
    "WITH closes AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM ("
    + P.DAILY_CLOSES_SQL
    + ")), pos AS (SELECT account_id, symbol, SUM(shares) AS shares FROM raw_portfolio_holdings WHERE shares > 0 AND avg_cost > 0 GROUP BY ALL), "
    "w AS (SELECT account_id, symbol, trade_date, CAST(shares AS DOUBLE) * CAST(prev_close AS DOUBLE) AS weight, daily_return "
    "FROM pos JOIN closes USING (symbol) WHERE daily_return IS NOT NULL), "
    "daily AS (SELECT account_id, trade_date, SUM(weight) AS whole, SUM(weight * daily_return) / SUM(weight) AS r FROM w GROUP BY ALL), "
    "symbols AS (SELECT account_id, symbol, COUNT(*) AS days FROM w GROUP BY ALL), "
    "parts AS (SELECT s.account_id, s.symbol, s.days, d.r, COALESCE(w.weight * w.daily_return / d.whole, 0) AS part "
    "FROM symbols s JOIN daily d USING (account_id) LEFT JOIN w ON w.account_id = s.account_id AND w.symbol = s.symbol AND w.trade_date = d.trade_date), "
    "c AS (SELECT account_id, symbol, ANY_VALUE(days) AS days, CASE WHEN COUNT(*) > 1 AND MIN(r) < MAX(r) "
    "THEN sqrt(252) * covar_samp(part, r) / stddev_samp(r) END AS contribution FROM parts GROUP BY ALL) "
    "SELECT *, contribution / SUM(contribution) OVER (PARTITION BY account_id) * 100 AS contribution_percent FROM c"
)

INDICATOR_SENSITIVITY_SQL = (
    "WITH daily AS (" + PORTFOLIO_DAILY_RETURNS_SQL + "), "
    "ind AS (SELECT indicator_name, indicator_date AS d, indicator_value AS v, row_number() OVER (PARTITION BY indicator_name, indicator_date ORDER BY created_at, id) AS rn "
    "FROM raw_economic_indicators WHERE indicator_date <= DATE '2025-12-31'), "
    "steps AS (SELECT indicator_name, d, lag(d) OVER w AS since, CAST(v - lag(v) OVER w AS DOUBLE) AS change FROM ind WHERE rn = 1 WINDOW w AS (PARTITION BY indicator_name ORDER BY d)), "
    "met AS (SELECT account_id, indicator_name, d, ANY_VALUE(change) AS change, exp(SUM(ln(1 + daily_return))) - 1 AS growth "
    "FROM steps JOIN daily ON trade_date > since AND trade_date <= d WHERE daily_return IS NOT NULL GROUP BY ALL) "
    "SELECT account_id, indicator_name, COUNT(*) AS intervals, CASE WHEN MIN(change) < MAX(change) AND MIN(growth) < MAX(growth) THEN corr(change, growth) END AS correlation, "
    "CASE WHEN MIN(change) < MAX(change) THEN covar_samp(change, growth) / var_samp(change) END AS sensitivity FROM met GROUP BY ALL"
)
