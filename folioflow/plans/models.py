"""The staging models and the valuation marts.

Staging models are exposed as temporary views; each write of a mart
is a new version of its table. Each builder takes DataFrames and settings; the jobs at
the bottom read a data folder and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions import labels
from ..operators import holdings as H
from ..operators import prices as P
from ..operators import transactions as T
from ..operators import valuation as V
from ..operators.ranking import rank_with_next
from ..session import work_dir
from ..sources.tables import Tables
from ..storage import replace_table


def stg_market_data(market: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid observable prices with recency rank, previous price, change and flags.

    rn and prev_price need each symbol's whole ordered history; they come
    from :func:`rank_with_next`, which splits a hot symbol over many tasks.
    """
    rows = P.valid_prices(P.observable(market, settings), settings)
    ranked = rank_with_next(rows, "symbol", list(P.RECENCY_KEYS), "price", "rn", "prev_price")
    change = F.when(
        F.col("prev_price").isNotNull(),
        (F.col("price") - F.col("prev_price")).cast("double") / F.col("prev_price").cast("double"),
    ).otherwise(F.lit(0.0))
    return ranked.select(
        "id",
        "symbol",
        "price",
        "prev_price",
        change.alias("price_change_pct"),
        "volume",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "adjusted_close",
        "timestamp",
        "source",
        "created_at",
        "rn",
        P.is_fresh(settings).alias("is_fresh"),
        P.has_volume().alias("has_volume"),
    )


def stg_portfolio_holdings(holdings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    flags = H.holding_flag_columns(settings)
    return H.held(holdings).select(
        "id",
        "account_id",
        "symbol",
        "shares",
        "avg_cost",
        H.cost_basis_col().alias("cost_basis"),
        "sector",
        "industry",
        "updated_at",
        "created_at",
        flags["total_cost_basis"].alias("total_cost_basis"),
        flags["is_valid_holding"].alias("is_valid_holding"),
        flags["is_large_position"].alias("is_large_position"),
        labels.position_size(H.cost_product()).alias("position_size_category"),
    )


def stg_transactions(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    flows = T.net_flow_columns()
    flags = T.flag_columns(settings)
    d = F.col("transaction_date")
    return T.staged_rows(transactions, settings).select(
        *T.KEY_COLUMNS,
        "shares",
        "price",
        "fees",
        T.total_amount_col().alias("total_amount"),
        "notes",
        "created_at",
        flows["net_amount"].alias("net_amount"),
        flows["net_shares"].alias("net_shares"),
        F.year(d).alias("transaction_year"),
        F.month(d).alias("transaction_month"),
        F.quarter(d).alias("transaction_quarter"),
        *[v.alias(k) for k, v in flags.items()],
    )


def build_models(market: DataFrame, holdings: DataFrame, transactions: DataFrame, mart_path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Expose the staging models as views, write the mart as the next version in ``mart_path``, return it.

    The views are lazy: nothing is computed until a reader queries them. The
    mart needs only the rows staged prices rank first and second per symbol
    and the valid staged holdings, so it is built through the pruned
    newest-two plan rather than by ranking every price.
    """
    stg_m = stg_market_data(market, settings)
    stg_h = stg_portfolio_holdings(holdings, settings)
    stg_t = stg_transactions(transactions, settings)
    stg_m.createOrReplaceTempView("stg_market_data")
    stg_h.createOrReplaceTempView("stg_portfolio_holdings")
    stg_t.createOrReplaceTempView("stg_transactions")
    mart = V.portfolio_performance(market, holdings, settings)
    return replace_table(mart, mart_path)


# ---------------------------------------------------------------- jobs


def stg_market_data_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Staged valid prices with recency rank, previous price, change and flags."""
    return stg_market_data(Tables(spark, folder).market, settings)


def stg_portfolio_holdings_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Staged holdings with cost, validity, size flags and size band."""
    return stg_portfolio_holdings(Tables(spark, folder).holdings, settings)


def stg_transactions_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Staged transactions with amounts, signed flows, calendar parts and validity flags."""
    return stg_transactions(Tables(spark, folder).transactions, settings)


def portfolio_performance_view(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """The mart as a lazy plan (no write), for reports that read it."""
    t = Tables(spark, folder)
    return V.portfolio_performance(t.market, t.holdings, settings)


def portfolio_performance_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, out: str | None = None) -> DataFrame:
    """Build the valuation mart and write it as an overwritten table."""
    path = out or work_dir(spark, "portfolio_performance")
    return replace_table(portfolio_performance_view(spark, folder, settings), path)


def account_portfolio_performance_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """The valuation mart with totals, allocation and concentration per account."""
    t = Tables(spark, folder)
    return V.portfolio_performance(t.market, t.holdings, settings, group_by=["account_id"])


def portfolio_performance_simple_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, out: str | None = None) -> DataFrame:
    """The simpler valuation mart on raw prices of any age, written as a table."""
    t = Tables(spark, folder)
    path = out or work_dir(spark, "portfolio_performance_simple")
    return replace_table(V.portfolio_performance_simple(t.market, t.holdings, settings), path)


def current_portfolio_summary_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each held position at the newest raw price of its symbol."""
    t = Tables(spark, folder)
    return V.current_portfolio_summary(t.market, t.holdings, settings)


def build_models_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, out: str | None = None) -> DataFrame:
    """Expose the staging views and write the valuation mart, returning it."""
    t = Tables(spark, folder)
    path = out or work_dir(spark, "portfolio_performance")
    return build_models(t.market, t.holdings, t.transactions, path, settings)



# Expected-result SQL (DuckDB, default settings) stating what the staging models return.
STG_PORTFOLIO_HOLDINGS_SQL = """
SELECT id, account_id, symbol, shares, avg_cost, CAST(ROUND(shares * avg_cost, 2) AS DECIMAL(19,2)) AS cost_basis,
       sector, industry, updated_at, created_at,
       CAST(CASE WHEN COALESCE(avg_cost > 0, false) THEN shares * avg_cost ELSE 0 END AS DECIMAL(38,12)) AS total_cost_basis,
       COALESCE(avg_cost > 0, false) AS is_valid_holding,
       COALESCE(shares * avg_cost > 1000000, false) AS is_large_position,
       CASE WHEN shares * avg_cost < 1000 THEN 'Small' WHEN shares * avg_cost < 10000 THEN 'Medium'
            WHEN shares * avg_cost < 100000 THEN 'Large' ELSE 'Very Large' END AS position_size_category
FROM raw_portfolio_holdings WHERE shares > 0
"""

STG_TRANSACTIONS_SQL = """
SELECT transaction_id, account_id, transaction_date, symbol, action, shares, price, fees,
       CAST(ROUND(CASE WHEN action IN ('BUY', 'TRANSFER_IN') THEN shares * price + fees
                       WHEN action IN ('SELL', 'TRANSFER_OUT') THEN shares * price - fees
                       ELSE shares * price END, 2) AS DECIMAL(19,2)) AS total_amount,
       notes, created_at,
       CAST(CASE WHEN action = 'BUY' THEN shares * price + COALESCE(fees, 0)
                 WHEN action = 'SELL' THEN shares * price - COALESCE(fees, 0) ELSE 0 END AS DECIMAL(38,12)) AS net_amount,
       CAST(CASE WHEN action = 'BUY' THEN shares WHEN action = 'SELL' THEN -shares ELSE 0 END AS DECIMAL(18,8)) AS net_shares,
       CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(quarter(transaction_date) AS INTEGER) AS transaction_quarter,
       true AS is_valid_action,
       COALESCE(transaction_date <= DATE '2025-12-31', false) AS is_valid_date,
       COALESCE(shares > 0 AND price > 0, false) AS is_valid_amounts
FROM raw_transactions
WHERE transaction_date >= DATE '2020-01-01' AND action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')
"""

STG_MARKET_DATA_SQL = """
WITH ranked AS (
  SELECT *,
         CAST(row_number() OVER w AS INTEGER) AS rn,
         lead(price) OVER w AS prev_price
  FROM raw_market_data
  WHERE price > 0.01 AND price < 50000
    AND "timestamp" >= TIMESTAMPTZ '2023-12-31 00:00:00+00'
    AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
  WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp" DESC, created_at DESC, id DESC)
)
SELECT id, symbol, price, prev_price,
       CASE WHEN prev_price IS NULL THEN 0.0 ELSE CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) END AS price_change_pct,
       volume, open_price, high_price, low_price, close_price, adjusted_close, "timestamp", source, created_at, rn,
       COALESCE("timestamp" >= TIMESTAMPTZ '2025-12-30 23:00:00+00', false) AS is_fresh,
       COALESCE(volume > 0, false) AS has_volume
FROM ranked
"""
