"""Money-weighted return: the yearly rate at which an account's payments grow to its closing value."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import date_lit, dec
from .accounts import MONEY, closes_on, shares_on, value
from .transactions import counted_rows, gross

LOWEST, HIGHEST = -0.999, 1000.0  # rates looked for
NARROW = 1e-6  # logarithmic width below which an interval is not split any more


def _sums(at: np.ndarray, years: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positive and the negative part of the grown amounts at each logarithmic rate; both only grow with the rate."""
    grown = np.exp(np.outer(at, years))
    return grown @ np.maximum(amounts, 0), grown @ np.maximum(-amounts, 0)


def solve_rate(years: np.ndarray, amounts: np.ndarray) -> float | None:
    """The rate nearest 0 at which ``amounts``, each growing for so many ``years``, add up to 0; None without one.

    Finds all such rates: intervals in which the sum cannot reach 0 are left
    out, those in which it only rises or only falls hold at most one rate, and
    the others are split.
    """
    years, amounts = years[amounts != 0], amounts[amounts != 0]
    if not len(amounts) or amounts.min() > 0 or amounts.max() < 0:
        return None
    amounts = amounts / np.abs(amounts).max()
    edges = np.linspace(np.log1p(LOWEST), np.log1p(HIGHEST), 17)
    low, high = edges[:-1], edges[1:]
    single: list[tuple[np.ndarray, np.ndarray]] = []
    touching = [np.zeros(0)]
    while len(low):
        (up_low, down_low), (up_high, down_high) = _sums(low, years, amounts), _sums(high, years, amounts)
        reached = (up_low - down_high <= 0) & (up_high - down_low >= 0)
        slope_low, slope_high = _sums(low, years, amounts * years), _sums(high, years, amounts * years)
        steady = (slope_low[0] > slope_high[1]) | (slope_high[0] < slope_low[1])
        crossed = (up_low - down_low) * (up_high - down_high) <= 0
        single.append((low[steady & crossed], high[steady & crossed]))
        open_ = reached & ~steady
        low, high = low[open_], high[open_]
        if len(low) and high[0] - low[0] < NARROW:
            middle = (low + high) / 2
            up, down = _sums(middle, years, amounts)
            touching.append(middle[np.abs(up - down) <= 1e-9 * (up + down)])
            break
        middle = (low + high) / 2
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
    low, high = (np.concatenate(side) for side in zip(*single))
    rising = np.subtract(*_sums(high, years, amounts)) > np.subtract(*_sums(low, years, amounts))
    for _ in range(60):
        middle = (low + high) / 2
        above = (np.subtract(*_sums(middle, years, amounts)) > 0) == rising
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    rates = np.expm1(np.concatenate([(low + high) / 2, *touching]))
    return float(rates[np.abs(rates).argmin()]) if len(rates) else None


def _rates(years: pd.Series, amounts: pd.Series) -> pd.Series:
    return pd.Series([solve_rate(np.asarray(y, float), np.asarray(a, float)) for y, a in zip(years, amounts)], dtype="float64")


def money_weighted_returns(holdings: DataFrame, transactions: DataFrame, closes: DataFrame, year: int, settings: Settings = DEFAULT) -> DataFrame:
    """Each account's value at both ends of ``year``, what was paid in, and the yearly rate that connects them.

    Payments are added up by day before an account's are brought together, so
    one account's equation has at most one term a day. Spark has no operator
    that solves it; each task solves its accounts' equations batch by batch.
    """
    before, last = dt.date(year - 1, 12, 31), min(dt.date(year, 12, 31), settings.today)
    rows = counted_rows(transactions, settings)
    values = shares_on(holdings, rows, [before, last]).join(closes_on(closes, [before, last]), "symbol", "left").groupBy("account_id").agg(
        value("s0", "p0").alias("opening"), value("s1", "p1").alias("closing")
    )
    action, fees = F.col("action"), F.coalesce("fees", dec("0"))
    paid = F.when(action.isin("BUY", "TRANSFER_IN"), gross()).when(action.isin("SELL", "TRANSFER_OUT", "DIVIDEND"), -gross()).otherwise(dec("0")) + fees
    in_year = (F.year("transaction_date") == year) & (F.col("transaction_date") <= date_lit(last))
    days = F.date_diff(date_lit(last), F.col("transaction_date"))
    payments = rows.where(in_year).groupBy("account_id", days.alias("days")).agg(F.sum(paid).cast(MONEY).alias("amount"))

    nothing = F.lit(0).cast(MONEY)
    both = (
        values.select("account_id", F.inline(F.array(
            F.struct(F.lit((last - before).days).alias("days"), F.col("opening").alias("amount"), F.col("opening"), nothing.alias("closing"), nothing.alias("paid")),
            F.struct(F.lit(0).alias("days"), (-F.col("closing")).alias("amount"), nothing.alias("opening"), F.col("closing"), nothing.alias("paid")),
        )))
        .unionByName(payments.select("account_id", "days", "amount", nothing.alias("opening"), nothing.alias("closing"), F.col("amount").alias("paid")))
        .groupBy("account_id", "days").agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("amount", "opening", "closing", "paid")])
        .groupBy("account_id").agg(
            *[F.sum(c).cast("double").alias(c) for c in ("opening", "closing", "paid")],
            F.array_sort(F.collect_list(F.struct("days", F.col("amount").cast("double").alias("amount")))).alias("terms"),
        )
    )
    years = F.transform("terms", lambda t: t["days"] / F.lit(365.0))
    return both.select(
        "account_id", F.col("opening").alias("opening_value"), F.col("paid").alias("paid_in"), F.col("closing").alias("closing_value"),
        F.pandas_udf(_rates, "double")(years, F.col("terms.amount")).alias("annual_return"),
    )
