"""Table constraints as an accept / quarantine split.

Parquet enforces no NOT NULL, length or CHECK rule, so each stored table's
rules are evaluated per row: ``failed_rules`` lists the names of the rules a
row breaks (sorted), and ``accepted`` is true when it breaks none. As in SQL
DDL, a CHECK whose outcome is NULL passes, and lengths count characters.
All rules of a table are one projection: a single pass, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, RUN_STATUSES, STORED_ACTIONS, Settings
from ..functions.exprs import date_lit, dec, ts_lit

Rule = tuple[str, Column]  # (name, predicate that must hold)


def not_null(col: str) -> Rule:
    return f"{col}_not_null", F.col(col).isNotNull()


def max_length(col: str, n: int) -> Rule:
    return f"{col}_length", F.length(col) <= n


def price_rules(settings: Settings = DEFAULT, now: Column | None = None) -> list[Rule]:
    """Rules of the price table; ``now`` is the instant a timestamp may not pass
    (``as_of`` unless a column such as the landing time is given)."""
    p = F.col("price")
    limit = ts_lit(settings.as_of) if now is None else now
    return [
        not_null("symbol"),
        max_length("symbol", 20),
        not_null("price"),
        ("price_positive", p > 0),
        ("price_range", (p >= dec(settings.price_min)) & (p <= dec(settings.stored_price_max))),
        ("volume_nonnegative", F.col("volume") >= 0),
        not_null("timestamp"),
        ("timestamp_not_future", F.col("timestamp") <= limit),
        not_null("source"),
        max_length("source", 50),
    ]


def holding_rules(settings: Settings = DEFAULT) -> list[Rule]:
    return [
        not_null("account_id"),
        max_length("account_id", 100),
        not_null("symbol"),
        max_length("symbol", 20),
        not_null("shares"),
        ("shares_nonnegative", F.col("shares") >= 0),
        not_null("avg_cost"),
        ("avg_cost_positive", F.col("avg_cost") > 0),
        max_length("sector", 100),
        max_length("industry", 100),
        max_length("asset_class", 50),
        max_length("currency", 3),
    ]


def transaction_rules(settings: Settings = DEFAULT) -> list[Rule]:
    return [
        not_null("transaction_id"),
        max_length("transaction_id", 255),
        not_null("account_id"),
        max_length("account_id", 100),
        not_null("transaction_date"),
        ("transaction_date_not_future", F.col("transaction_date") <= date_lit(settings.today)),
        not_null("symbol"),
        max_length("symbol", 20),
        not_null("action"),
        ("action_allowed", F.col("action").isin(*STORED_ACTIONS)),
        ("shares_positive", F.col("shares") > 0),
        ("price_positive", F.col("price") > 0),
        ("fees_nonnegative", F.col("fees") >= 0),
        ("settlement_not_before_trade", F.col("settlement_date") >= F.col("transaction_date")),
        max_length("currency", 3),
        max_length("exchange", 20),
        max_length("source", 50),
    ]


def indicator_rules(settings: Settings = DEFAULT) -> list[Rule]:
    return [
        not_null("indicator_name"),
        max_length("indicator_name", 100),
        not_null("indicator_value"),
        not_null("indicator_date"),
        max_length("frequency", 20),
        max_length("units", 50),
        not_null("source"),
        max_length("source", 50),
    ]


def run_rules(settings: Settings = DEFAULT) -> list[Rule]:
    return [
        not_null("dag_id"),
        max_length("dag_id", 100),
        not_null("run_id"),
        max_length("run_id", 250),
        max_length("task_id", 100),
        not_null("start_time"),
        not_null("status"),
        ("status_allowed", F.col("status").isin(*RUN_STATUSES)),
    ]


RULES = {
    "raw_market_data": price_rules,
    "raw_portfolio_holdings": holding_rules,
    "raw_transactions": transaction_rules,
    "raw_economic_indicators": indicator_rules,
    "job_runs": run_rules,
}


def failed_rules(rules: list[Rule]) -> Column:
    """Sorted names of the rules a row breaks; a NULL outcome passes."""
    broken = [F.when(~F.coalesce(pred, F.lit(True)), F.lit(name)) for name, pred in rules]
    return F.array_sort(F.array_compact(F.array(*broken)))


def check_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``failed_rules`` and ``accepted`` to every row."""
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn("accepted", F.size("failed_rules") == 0)


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("accepted")).drop("accepted", "failed_rules")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("accepted"))
