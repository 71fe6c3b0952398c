"""Account history from transactions: realized gains and monthly statements.

Shares of different days are added in one unit, across all splits (see
:mod:`.splits`).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import date_lit, dec, utc_date
from .holdings import held
from .prices import DAILY_CLOSES_SQL, newest_per_key, observable, valid_prices
from .splits import RESTATED, original, restated, share_periods, shares_by_day
from .transactions import counted_rows, gross, net_flow_columns

DAY = ["pair", "transaction_date"]
PRICE = "decimal(9,4)"  # holds every valid price
MONEY = "decimal(38,12)"


def realized_gains(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Proceeds, cost and gain of the shares sold, per account, symbol and year, oldest purchases first.

    On a line of all shares ever bought, in order, sales use up one stretch
    after the other. A year's sales thus cover one stretch, and its cost is
    that of the purchases lying in it; no sale is paired with single
    purchases. Sales beyond what was held are unmatched: their running total
    is the most by which sales have exceeded purchases so far.
    """
    # A struct of NULLs is not NULL, so rows without an account or symbol join as well.
    rows = counted_rows(transactions, settings).where(F.col("action").isin("BUY", "SELL", "SPLIT")).select(
        F.struct("account_id", "symbol").alias("pair"), "transaction_date", "action", "created_at", "transaction_id", "shares", "price", "fees",
        net_flow_columns()["net_amount"].cast("double").alias("amount"),
    )
    before = Window.partitionBy("pair").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(RESTATED)
    bought, sold = [F.when(F.col("action") == action, F.col("shares")) for action in ("BUY", "SELL")]
    days = (
        shares_by_day(rows, bought=bought, sold=sold)
        .withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), zero).cast(RESTATED) for c in ("bought", "sold")})
        .withColumn("short", (F.col("sold_before") + F.col("sold") - F.col("bought_before") - F.col("bought")).cast(RESTATED))
        .withColumn("short_before", F.greatest(zero, F.max("short").over(before)))
        .select(*DAY, "factor", "bought", "bought_before", "sold_before", "short_before")
    )
    order = Window.partitionBy(*DAY, "action").orderBy("created_at", "transaction_id", "price", "shares", "fees").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.where(F.col("action") != "SPLIT")
        .join(days, DAY)
        .withColumn("moved", restated(F.col("shares"), F.col("factor")))
        .withColumn("up_to", F.sum("moved").over(order).cast(RESTATED))
    )

    bought = placed.where(F.col("action") == "BUY").select(
        "pair", "amount", "moved", (F.col("bought_before") + F.col("up_to")).cast(RESTATED).alias("end")
    ).withColumn("start", (F.col("end") - F.col("moved")).cast(RESTATED))

    # Purchases of the day come before its sales.
    excess = F.col("sold_before") + F.col("up_to") - F.col("bought_before") - F.col("bought")
    sales = (
        placed.where(F.col("action") == "SELL")
        .withColumn("short_after", F.greatest("short_before", excess.cast(RESTATED)))
        .withColumn("short_until", F.greatest("short_before", (excess - F.col("moved")).cast(RESTATED)))
        .withColumn("missing", (F.col("short_after") - F.col("short_until")).cast(RESTATED))
        .withColumn("end", (F.col("sold_before") + F.col("up_to") - F.col("short_after")).cast(RESTATED))
        .withColumn("matched", (F.col("moved") - F.col("missing")).cast(RESTATED))
    )
    years = sales.groupBy("pair", F.year("transaction_date").alias("sale_year")).agg(
        F.sum("shares").cast("decimal(38,8)").alias("shares_sold"),
        F.round(F.sum(original(F.col("missing"), F.col("factor"))), 8).cast("decimal(38,8)").alias("unmatched_shares"),
        F.sum(F.col("amount") * (F.col("matched").cast("double") / F.col("moved").cast("double"))).alias("proceeds"),
        F.min((F.col("end") - F.col("matched")).cast(RESTATED)).alias("first"),
        F.max("end").alias("last"),
    )
    used = F.least("end", "last") - F.greatest("start", "first")
    cost = (
        years.select("pair", "sale_year", "first", "last")
        .join(bought, "pair")
        .where((F.col("start") < F.col("last")) & (F.col("end") > F.col("first")))
        .groupBy("pair", "sale_year")
        .agg(F.sum(F.col("amount") * (used.cast("double") / F.col("moved").cast("double"))).alias("cost"))
    )
    return years.join(cost, ["pair", "sale_year"], "left").select(
        "pair.account_id", "pair.symbol", "sale_year", "shares_sold", "unmatched_shares", "proceeds",
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        (F.col("proceeds") - F.coalesce("cost", F.lit(0.0))).alias("realized_gain"),
    )


def month_ends(year: int, today: dt.date) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each month of ``year`` that has begun; the current month ends today."""
    firsts = [dt.date(year, m, 1) for m in range(1, 13)]
    return [(f, min(today, f.replace(day=calendar.monthrange(year, f.month)[1]))) for f in firsts if f <= today]


def shares_on(holdings: DataFrame, rows: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Shares of every account and symbol at the end of each date (``s0``, ``s1``...)."""
    periods = share_periods(held(holdings), rows)

    def on(day: dt.date) -> Column:
        begun = F.col("valid_from").isNull() | (F.col("valid_from") <= date_lit(day))
        return F.max(F.when(begun & (F.col("valid_to").isNull() | (F.col("valid_to") >= date_lit(day))), F.col("shares")))

    sums = periods.groupBy("pair").agg(*[on(d).cast("decimal(28,8)").alias(f"s{i}") for i, d in enumerate(dates)])
    return sums.select("pair.account_id", "pair.symbol", *[f"s{i}" for i in range(len(dates))])


def closes_on(closes: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Each symbol's latest close up to each date (``p0``, ``p1``...), NULL before its first."""
    return closes.groupBy("symbol").agg(
        *[F.max(F.when(F.col("trade_date") <= date_lit(d), F.struct("trade_date", "close"))).getField("close").cast(PRICE).alias(f"p{i}") for i, d in enumerate(dates)]
    )


def value(shares: str, price: str) -> Column:
    """Exact value of all positions of a group; one without a price counts 0."""
    return F.sum(F.coalesce(F.col(shares) * F.col(price), dec("0"))).cast(MONEY)


def account_statements(holdings: DataFrame, transactions: DataFrame, closes: DataFrame, year: int, settings: Settings = DEFAULT) -> DataFrame:
    """Opening and closing value, flows and gain of every account for each month of ``year`` up to today."""
    months = month_ends(year, settings.today)
    dates = [dt.date(year - 1, 12, 31), *[last for _, last in months]]
    rows = counted_rows(transactions, settings)
    values = shares_on(holdings, rows, dates).join(closes_on(closes, dates), "symbol", "left").groupBy("account_id").agg(
        *[value(f"s{i}", f"p{i}").alias(f"v{i}") for i in range(len(dates))]
    )
    flows = ("bought", "sold", "transferred", "dividends", "fees")
    none = F.lit(0).cast(MONEY)
    lines = [F.struct(date_lit(first).alias("month"), F.col(f"v{i}").alias("opening"), F.col(f"v{i + 1}").alias("closing")) for i, (first, _) in enumerate(months)]
    line = F.array(*lines) if lines else F.array().cast(f"array<struct<month:date,opening:{MONEY},closing:{MONEY}>>")
    balances = values.select("account_id", F.inline(line)).withColumns({c: none for c in flows})

    def total(*signed: tuple[str, int]) -> Column:
        amount = F.lit(None)
        for action, sign in signed:
            amount = F.when(F.col("action") == action, gross() * sign).otherwise(amount)
        return F.coalesce(F.sum(amount), none).cast(MONEY)

    flowed = rows.where(F.year("transaction_date") == year).groupBy("account_id", F.trunc("transaction_date", "month").alias("month")).agg(
        total(("BUY", 1)).alias("bought"), total(("SELL", 1)).alias("sold"), total(("TRANSFER_IN", 1), ("TRANSFER_OUT", -1)).alias("transferred"),
        total(("DIVIDEND", 1)).alias("dividends"), F.coalesce(F.sum("fees"), none).cast(MONEY).alias("fees"),
    ).withColumns({"opening": none, "closing": none})
    both = balances.unionByName(flowed).groupBy("account_id", "month").agg(*[F.sum(c).alias(c) for c in ("opening", "closing", *flows)])
    # Each sum takes a digit more; from the widest decimal on it would take it from the places.
    closing, opening, bought, sold, moved_in = (F.col(c).cast("decimal(33,12)") for c in ("closing", "opening", "bought", "sold", "transferred"))
    gain = closing - opening - bought + sold - moved_in
    return both.select(
        "account_id", "month", F.col("opening").cast("double").alias("opening_value"), *[F.col(c).cast("double").alias(c) for c in flows],
        gain.cast("double").alias("gain"), F.col("closing").cast("double").alias("closing_value"),
    )


def restated_account_values(market: DataFrame, holdings: DataFrame, transactions: DataFrame, year: int, settings: Settings = DEFAULT) -> DataFrame:
    """Each account's value at past month ends of ``year``, by the prices known then and by those known now.

    A price counts from the month in which it was both dated and landed. One
    aggregate keeps each symbol's newest price per month, and a window of a few
    months per symbol carries it on, so the prices are read and shuffled once
    for all month ends.
    """
    ends = [last for _, last in month_ends(year, settings.today) if last < settings.today]
    rows = counted_rows(transactions, settings)

    def month(day: Column) -> Column:
        """Month end from which on ``day`` counts, 0 for the first one."""
        return F.greatest(F.lit(0), (F.year(day) - year) * 12 + F.month(day) - 1)

    prices = valid_prices(observable(market, settings), settings).select(
        "symbol", "timestamp", "created_at", "id", "price", month(utc_date("timestamp")).alias("dated"), month(utc_date("created_at")).alias("landed")
    )
    slots = newest_per_key(prices.withColumn("landed", F.greatest("dated", "landed")), ["symbol", "dated", "landed"], ["timestamp", "created_at", "id", "price"])

    def newest(slot: str, i: int) -> Column:
        return F.max(F.when(F.col(slot) <= i, F.struct("timestamp", "created_at", "id", "price"))).getField("price").cast(PRICE)

    closes = slots.groupBy("symbol").agg(
        *[newest("dated", i).alias(f"now{i}") for i in range(len(ends))], *[newest("landed", i).alias(f"then{i}") for i in range(len(ends))]
    )
    revised = [(F.col(f"s{i}") != 0) & ~F.col(f"now{i}").eqNullSafe(F.col(f"then{i}")) for i in range(len(ends))]
    lines = [
        F.struct(date_lit(d.replace(day=1)).alias("month"), F.col(f"v_then{i}").cast("double").alias("reported_value"),
                 F.col(f"v_now{i}").cast("double").alias("restated_value"), F.col(f"revised{i}").alias("revised_positions"))
        for i, d in enumerate(ends)
    ]
    line = F.array(*lines) if lines else F.array().cast("array<struct<month:date,reported_value:double,restated_value:double,revised_positions:bigint>>")
    return (
        shares_on(holdings, rows, ends).join(closes, "symbol", "left").groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            *[value(f"s{i}", f"{known}{i}").alias(f"v_{known}{i}") for i in range(len(ends)) for known in ("now", "then")],
            *[F.count_if(r).alias(f"revised{i}") for i, r in enumerate(revised)],
        )
        .select("account_id", F.inline(line))
    )


# Expected-result SQL (DuckDB, default settings) of the monthly statements.
_SHARES_CTES = """
WITH tx AS (SELECT DISTINCT * FROM raw_transactions WHERE transaction_date <= DATE '2025-12-31' AND shares > 0 AND price > 0),
ends AS (SELECT CAST(m AS DATE) AS month, CAST(m AS DATE) - 1 AS opened, last_day(m) AS closed
         FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) g(m)),
dates AS (SELECT opened AS d FROM ends UNION SELECT closed FROM ends),
splits AS (SELECT account_id, symbol, transaction_date AS d, price FROM tx WHERE action = 'SPLIT'),
moves AS (
  SELECT account_id, symbol, transaction_date AS at,
         CAST(CASE WHEN action IN ('BUY', 'TRANSFER_IN') THEN shares WHEN action IN ('SELL', 'TRANSFER_OUT') THEN -shares ELSE 0 END
         * CAST(COALESCE((SELECT product(price) FROM splits s WHERE s.account_id = t.account_id AND s.symbol = t.symbol AND s.d > t.transaction_date), 1)
                AS DECIMAL(12,6)) AS DECIMAL(38,14)) AS moved FROM tx t),
held AS (SELECT account_id, symbol, SUM(shares) AS h FROM raw_portfolio_holdings WHERE shares > 0 GROUP BY ALL),
pairs AS (SELECT account_id, symbol FROM held UNION SELECT account_id, symbol FROM tx),
undone AS (
  SELECT p.account_id, p.symbol, d.d, COALESCE(ANY_VALUE(h.h), 0) - COALESCE(SUM(m.moved) FILTER (m.at > d.d), 0) AS left_over
  FROM pairs p CROSS JOIN dates d LEFT JOIN held h USING (account_id, symbol) LEFT JOIN moves m ON m.account_id = p.account_id AND m.symbol = p.symbol
  GROUP BY ALL),
shares AS (
  SELECT u.account_id, u.symbol, u.d, ROUND(CAST(u.left_over AS DOUBLE)
         / COALESCE((SELECT product(price) FROM splits s WHERE s.account_id = u.account_id AND s.symbol = u.symbol AND s.d > u.d), 1), 8) AS n
  FROM undone u)"""

ACCOUNT_STATEMENTS_SQL = _SHARES_CTES + """,
closes AS (SELECT symbol, trade_date, close FROM (""" + DAILY_CLOSES_SQL + """)),
worth AS (
  SELECT s.account_id, s.d, SUM(s.n * COALESCE(CAST(c.close AS DOUBLE), 0)) AS v
  FROM shares s ASOF LEFT JOIN closes c ON c.symbol = s.symbol AND c.trade_date <= s.d GROUP BY ALL),
flows AS (
  SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         SUM(shares * price) FILTER (action = 'BUY') AS bought, SUM(shares * price) FILTER (action = 'SELL') AS sold,
         SUM(CASE action WHEN 'TRANSFER_IN' THEN shares * price WHEN 'TRANSFER_OUT' THEN -shares * price END) AS transferred,
         SUM(shares * price) FILTER (action = 'DIVIDEND') AS dividends, SUM(fees) AS fees
  FROM tx GROUP BY ALL)
SELECT o.account_id, e.month, o.v AS opening_value, CAST(COALESCE(bought, 0) AS DOUBLE) AS bought, CAST(COALESCE(sold, 0) AS DOUBLE) AS sold,
       CAST(COALESCE(transferred, 0) AS DOUBLE) AS transferred, CAST(COALESCE(dividends, 0) AS DOUBLE) AS dividends,
       CAST(COALESCE(fees, 0) AS DOUBLE) AS fees,
       c.v - o.v - COALESCE(bought, 0) + COALESCE(sold, 0) - COALESCE(transferred, 0) AS gain, c.v AS closing_value
FROM ends e JOIN worth o ON o.d = e.opened JOIN worth c ON c.d = e.closed AND c.account_id = o.account_id
LEFT JOIN flows f ON f.account_id = o.account_id AND f.month = e.month
"""

# For each past month end: the newest price of each symbol by date, among all rows and among those that had landed by then.
RESTATED_ACCOUNT_VALUES_SQL = _SHARES_CTES + """,
valid AS (SELECT symbol, price, "timestamp" AS seen, created_at, id FROM raw_market_data WHERE price > 0.01 AND price < 50000
          AND "timestamp" BETWEEN TIMESTAMPTZ '2023-12-31 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:00:00+00'),
past AS (SELECT month, closed, CAST(closed + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS ended FROM ends WHERE closed < DATE '2025-12-31'),
prices AS (SELECT month, closed AS d, symbol, arg_max(price, (seen, created_at, id)) AS restated,
                  arg_max(price, (seen, created_at, id)) FILTER (created_at < ended) AS reported
           FROM past JOIN valid ON seen < ended GROUP BY ALL)
SELECT s.account_id, e.month, SUM(s.n * COALESCE(CAST(p.reported AS DOUBLE), 0)) AS reported_value,
       SUM(s.n * COALESCE(CAST(p.restated AS DOUBLE), 0)) AS restated_value, COUNT(*) FILTER (s.n <> 0 AND p.reported IS DISTINCT FROM p.restated) AS revised_positions
FROM past e JOIN shares s ON s.d = e.closed LEFT JOIN prices p ON p.d = s.d AND p.symbol = s.symbol GROUP BY ALL
"""
