"""Return metrics: time-weighted return, portfolio daily returns, Sharpe ratio, alpha, account risk.

Everything starts from daily closes (one row per symbol and trading day), so
the per-symbol windows see at most one row per calendar day however many
prices a symbol has. Products of (1 + r) are sums of ``log1p`` inside a plain
aggregate, which Spark combines map-side.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import date_lit


def time_weighted_return(closes: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Compounded return per symbol over daily closes dated in [start, end].

    A return is compounded when its previous close also lies in the window,
    so the result equals last close / first close in the window - 1.
    """
    rows = closes
    if start is not None:
        rows = rows.where(F.col("trade_date") >= date_lit(start))
    if end is not None:
        rows = rows.where(F.col("trade_date") <= date_lit(end))
    if "prev_date" not in rows.columns:
        raise ValueError("daily closes need prev_date")
    inside = F.col("daily_return").isNotNull() & F.col("prev_date").isNotNull()
    if start is not None:
        inside = inside & (F.col("prev_date") >= date_lit(start))
    log_growth = F.sum(F.when(inside, F.log1p("daily_return")))
    return rows.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_if(inside).alias("days"),
        F.coalesce(F.expm1(log_growth), F.lit(0.0)).alias("twr"),
    )


def account_positions(holdings: DataFrame) -> DataFrame:
    """Current shares per (account, symbol) over valid holdings, repeats added."""
    return (
        holdings.where((F.col("shares") > 0) & (F.col("avg_cost") > 0))
        .groupBy("account_id", "symbol")
        .agg(F.sum("shares").alias("shares"))
    )


def position_months(holdings: DataFrame, closes: DataFrame, day: Column) -> DataFrame:
    """Every position and month with a return; ``days`` lists ``day`` for each of its daily closes with a return.

    A symbol's closes are packed into one row a month, so the join and the
    shuffle by account and month move one row per position and month; a large
    account is spread over as many tasks as there are months.
    """
    month = F.trunc("trade_date", "month").alias("month")
    packed = closes.where(F.col("daily_return").isNotNull()).groupBy("symbol", month).agg(F.collect_list(day).alias("days"))
    return account_positions(holdings).join(packed, "symbol").repartition("account_id", "month")


def position_days(holdings: DataFrame, closes: DataFrame) -> DataFrame:
    """Every position and day with a return: its weight ``_w`` and weight times return ``_wr``, both exact.

    weight = current shares x the previous close the return starts from.
    Rows are expanded into days only after the shuffle.
    """
    met = position_months(holdings, closes, F.struct("trade_date", "close", "prev_close"))
    # weight x return = shares x prev_close x (close / prev_close - 1)
    #                 = shares x (close - prev_close),
    # so both sums are exact decimals: the result does not depend on the
    # order rows are added in, hence not on partitioning or retries.
    # Operands are narrowed (up to 10^12 shares, 10^14 per price step) so
    # Spark's product type keeps 10 and 11 fraction digits.
    shares = F.col("shares").cast("decimal(20,8)")
    return met.select("account_id", "symbol", "month", "shares", F.inline("days")).select(
        "account_id",
        "symbol",
        "month",
        "trade_date",
        (shares * F.col("prev_close")).alias("_w"),
        (shares * (F.col("close") - F.col("prev_close")).cast("decimal(18,4)")).alias("_wr"),
    )


def portfolio_daily_returns(holdings: DataFrame, closes: DataFrame) -> DataFrame:
    """Value-weighted mean of held symbols' daily returns per account and day, added up where the days are."""
    return (
        position_days(holdings, closes).groupBy("account_id", "month", "trade_date")
        .agg(
            F.sum("_wr").alias("_wr"),
            F.sum("_w").alias("_ws"),
            F.count(F.lit(1)).alias("positions"),
        )
        .select(
            "account_id",
            "trade_date",
            F.when(F.col("_ws") != 0, F.col("_wr").cast("double") / F.col("_ws").cast("double")).alias("daily_return"),
            "positions",
        )
    )


def sharpe_ratio(daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(trading_days x mean - rate) / (sqrt(trading_days) x sample stddev) per account."""
    n = F.count("daily_return")
    s = F.stddev_samp("daily_return")
    root = math.sqrt(settings.trading_days)
    agg = daily.where(F.col("daily_return").isNotNull()).groupBy("account_id").agg(
        n.alias("days"), F.avg("daily_return").alias("mean_daily_return"), s.alias("_s")
    )
    vol = F.when(F.col("days") >= 2, F.col("_s") * root)
    sharpe = F.when((F.col("days") >= 2) & (F.col("_s") != 0), (F.col("mean_daily_return") * settings.trading_days - settings.risk_free_rate) / (F.col("_s") * root))
    return agg.select("account_id", "days", "mean_daily_return", vol.alias("volatility"), sharpe.alias("sharpe_ratio"))


def alpha(daily: DataFrame, benchmark_daily: DataFrame) -> DataFrame:
    """Compounded account return minus compounded benchmark return on shared dates.

    The benchmark has one row per calendar day of a single index, a size
    bounded by the time span rather than by the data, so it is broadcast.
    """
    shared = daily.where(F.col("daily_return").isNotNull()).join(F.broadcast(benchmark_daily), "trade_date")
    agg = shared.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("shared_days"),
        F.expm1(F.sum(F.log1p("daily_return"))).alias("portfolio_return"),
        F.expm1(F.sum(F.log1p("benchmark_return"))).alias("benchmark_return"),
    )
    return agg.withColumn("alpha", F.col("portfolio_return") - F.col("benchmark_return"))


def account_risk(daily: DataFrame, benchmark_daily: DataFrame) -> DataFrame:
    """Deepest loss from a peak, value at risk and sensitivity to the benchmark of each account.

    Windows and the exact quantile see one row per account and calendar day.
    """
    so_far = Window.partitionBy("account_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        daily.where(F.col("daily_return").isNotNull())
        .withColumn("index", F.product(F.col("daily_return") + 1).over(so_far))
        .withColumn("loss", F.col("index") / F.greatest(F.lit(1.0), F.max("index").over(so_far)) - 1)
        .join(F.broadcast(benchmark_daily), "trade_date", "left")
    )
    shared = F.col("benchmark_return")
    figures = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min(F.struct("loss", "trade_date")).alias("worst"),
        (-F.percentile("daily_return", F.lit(0.05))).alias("value_at_risk"),
        F.covar_samp("daily_return", shared).alias("together"),
        F.var_samp(shared).alias("alone"),
    )
    return figures.select(
        "account_id",
        "days",
        F.col("worst.loss").alias("max_drawdown"),
        F.when(F.col("worst.loss") < 0, F.col("worst.trade_date")).alias("trough_date"),
        "value_at_risk",
        F.when(F.col("alone") > 0, F.col("together") / F.col("alone")).alias("beta"),
    )


def risk_contributions(holdings: DataFrame, closes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The part of each account's volatility that each of its symbols contributes.

    An account's daily return is the sum of its symbols' parts, so its variance
    is the sum of their covariances with it. Both follow from a few sums per
    account and symbol; no matrix of symbols against symbols is built. Shares
    and prices are counted in units of their last decimal place: as doubles
    they are whole numbers, several times faster to add up than decimals.
    """
    day = Window.partitionBy("account_id", "month", "day")
    closes_of_day = F.struct(
        F.dayofmonth("trade_date").alias("day"),
        (F.col("prev_close") * 10_000).cast("double").alias("before"),
        ((F.col("close") - F.col("prev_close")) * 10_000).cast("double").alias("step"),
    )
    shares = (F.col("shares") * 100_000_000).cast("double").alias("shares")
    parts = (
        position_months(holdings, closes, closes_of_day)
        .sortWithinPartitions("account_id", "month")  # the windows sort many more rows, quickly if an account's are together
        .select("account_id", "symbol", "month", shares, F.inline("days"))
        .select(
            "account_id", "symbol", "month", "day",
            (F.col("shares") * F.col("before")).alias("weight"), (F.col("shares") * F.col("step")).alias("gain"),
        )
        .withColumn("whole", F.sum("weight").over(day))
        .withColumn("daily", F.sum("gain").over(day) / F.col("whole"))
        .withColumn("part", F.col("gain") / F.col("whole"))
        .withColumn("one_of", 1.0 / F.count(F.lit(1)).over(day))
    )
    symbols = parts.groupBy("account_id", "symbol").agg(
        F.count(F.lit(1)).alias("days"), F.sum("part").alias("part"), F.sum(F.col("part") * F.col("daily")).alias("together"),
        F.sum("one_of").alias("dates"), F.min("daily").alias("least"), F.max("daily").alias("most"),
    )
    account = Window.partitionBy("account_id")
    dates = F.round(F.sum("dates").over(account))
    mean = F.sum("part").over(account) / dates
    covariance = (F.col("together") - mean * F.col("part")) / F.nullif(dates - 1, F.lit(0.0))
    varies = F.min("least").over(account) < F.max("most").over(account)
    variances = symbols.withColumn("covariance", F.when(varies, covariance))
    variance = F.sum("covariance").over(account)
    return variances.select(
        "account_id", "symbol", "days",
        (math.sqrt(settings.trading_days) * F.col("covariance") / F.sqrt(variance)).alias("contribution"),
        (F.col("covariance") / variance * 100).alias("contribution_percent"),
    )


def indicator_sensitivity(daily: DataFrame, indicators: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How each account's return moves with the change of each indicator from one of its dates to the next.

    ``indicators`` has one row per name and date. Every day is told which
    intervals it lies in, a table of days and indicators that does not grow
    with the accounts, and an account's days are multiplied up per interval.
    Only the daily returns are shuffled, by account; all that follows from them
    is worked out where they are.
    """
    known = indicators.where(F.col("indicator_date") <= date_lit(settings.today))
    dates = Window.partitionBy("indicator_name").orderBy("indicator_date")
    change = (F.col("indicator_value") - F.lag("indicator_value").over(dates)).cast("double")
    intervals = known.select("indicator_name", "indicator_date", F.lag("indicator_date").over(dates).alias("after"), change.alias("change")).where("after is not null")
    begun = F.greatest(F.date_add("after", 1), date_lit(settings.lookback_start.date()))
    days = intervals.where(F.col("indicator_date") >= begun).select("indicator_name", "indicator_date", "change", F.explode(F.sequence(begun, F.col("indicator_date"))).alias("trade_date"))
    returns = daily.where(F.col("daily_return").isNotNull()).select("account_id", "trade_date", F.log1p("daily_return").alias("log_growth")).repartition("account_id")
    met = returns.join(F.broadcast(days), "trade_date").groupBy("account_id", "indicator_name", "indicator_date").agg(
        F.first("change").alias("change"), F.expm1(F.sum("log_growth")).alias("growth")
    )
    changes, moves = F.min("change") < F.max("change"), F.min("growth") < F.max("growth")
    return met.groupBy("account_id", "indicator_name").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.when(changes & moves, F.corr("change", "growth")).alias("correlation"),
        F.when(changes, F.covar_samp("change", "growth") / F.var_samp("change")).alias("sensitivity"),
    )
