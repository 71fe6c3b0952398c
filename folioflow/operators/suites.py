"""Expectation suites over the day's batches, and their audit records.

Three suites run on three batches: prices since yesterday's midnight,
holdings with positive shares, transactions of the last 30 days. Each suite
is one aggregate over its batch (plus one grouped count for a uniqueness
rule); rule results are kept in suite order as an array of structs.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, STORED_ACTIONS, Settings
from ..functions.exprs import date_lit, dec, round_half_up, ts_lit
from ..functions.local import with_one_row
from .expectations import SYMBOL_PATTERN, duplicate_groups

RESULT_TYPE = "array<struct<expectation_type:string,column:string,success:boolean,unexpected_count:bigint>>"


@dataclasses.dataclass(frozen=True)
class Rule:
    expectation_type: str
    column: str | None
    lo: str | None = None
    hi: str | None = None
    values: tuple[str, ...] = ()
    pattern: str | None = None
    type_name: str | None = None


@dataclasses.dataclass(frozen=True)
class Suite:
    name: str
    asset: str
    rules: tuple[Rule, ...]


SUITES = (
    Suite(
        "raw_market_data_suite",
        "raw_market_data",
        (
            Rule("expect_table_row_count_to_be_between", None, "1", "10000"),
            Rule("expect_column_values_to_not_be_null", "symbol"),
            Rule("expect_column_values_to_not_be_null", "price"),
            Rule("expect_column_values_to_be_between", "price", "0.01", "100000"),
            Rule("expect_column_values_to_be_of_type", "timestamp", type_name="timestamp"),
            Rule("expect_column_values_to_be_dateutil_parseable", "timestamp"),
        ),
    ),
    Suite(
        "raw_portfolio_holdings_suite",
        "raw_portfolio_holdings",
        (
            Rule("expect_table_row_count_to_be_between", None, "1", "1000"),
            Rule("expect_column_values_to_not_be_null", "symbol"),
            Rule("expect_column_values_to_not_be_null", "shares"),
            Rule("expect_column_values_to_be_between", "shares", "0", None),
            Rule("expect_column_values_to_be_between", "avg_cost", "0.01", "100000"),
            Rule("expect_column_values_to_match_regex", "symbol", pattern=SYMBOL_PATTERN),
        ),
    ),
    Suite(
        "raw_transactions_suite",
        "raw_transactions",
        (
            Rule("expect_column_values_to_not_be_null", "transaction_id"),
            Rule("expect_column_values_to_be_unique", "transaction_id"),
            Rule("expect_column_values_to_be_in_set", "action", values=STORED_ACTIONS),
            Rule("expect_column_values_to_be_between", "shares", "0", None),
            Rule("expect_column_values_to_be_between", "price", "0.01", "100000"),
        ),
    ),
)

# Date-time formats a text column may use to count as parseable.
DATETIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "yyyy-MM-dd HH:mm:ssXXX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
)


def batches(market: DataFrame, holdings: DataFrame, transactions: DataFrame, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    since = settings.today - dt.timedelta(days=settings.recent_days)
    return {
        "raw_market_data": market.where(F.col("timestamp") >= ts_lit(settings.midnight(1))),
        "raw_portfolio_holdings": holdings.where(F.col("shares") > 0),
        "raw_transactions": transactions.where(F.col("transaction_date") >= date_lit(since)),
    }


def _unexpected(rule: Rule, df: DataFrame) -> Column:
    """Aggregate counting the rows that fail a row-level rule."""
    c = F.col(rule.column) if rule.column else None
    t = rule.expectation_type
    if t == "expect_table_row_count_to_be_between":
        return F.count(F.lit(1))
    if t == "expect_column_values_to_not_be_null":
        return F.count_if(c.isNull())
    if t == "expect_column_values_to_be_between":
        bad = F.lit(False)
        if rule.lo is not None:
            bad = bad | (c < dec(rule.lo))
        if rule.hi is not None:
            bad = bad | (c > dec(rule.hi))
        return F.count_if(c.isNotNull() & bad)
    if t == "expect_column_values_to_be_in_set":
        return F.count_if(c.isNotNull() & ~c.isin(*rule.values))
    if t == "expect_column_values_to_match_regex":
        return F.count_if(c.isNotNull() & ~c.rlike(rule.pattern))
    if t == "expect_column_values_to_be_of_type":
        actual = df.schema[rule.column].dataType.simpleString()
        return F.lit(0) if actual == rule.type_name else F.count(c)
    if t == "expect_column_values_to_be_dateutil_parseable":
        if df.schema[rule.column].dataType.typeName() in ("timestamp", "timestamp_ntz", "date"):
            return F.lit(0)
        parsed = F.coalesce(*[F.try_to_timestamp(c.cast("string"), F.lit(f)) for f in DATETIME_FORMATS])
        return F.count_if(c.isNotNull() & parsed.isNull())
    raise ValueError(t)


def _success(rule: Rule, unexpected: Column) -> Column:
    if rule.expectation_type == "expect_table_row_count_to_be_between":
        ok = F.lit(True)
        if rule.lo is not None:
            ok = ok & (unexpected >= int(rule.lo))
        if rule.hi is not None:
            ok = ok & (unexpected <= int(rule.hi))
        return ok
    return unexpected == 0


def suite_results(suite: Suite, batch: DataFrame) -> DataFrame:
    """One row: the suite's rule results in order, from one pass over the batch."""
    plain = [(i, r) for i, r in enumerate(suite.rules) if r.expectation_type != "expect_column_values_to_be_unique"]
    stats = batch.agg(*[_unexpected(r, batch).cast("bigint").alias(f"_u{i}") for i, r in plain]) if plain else None
    for i, r in enumerate(suite.rules):
        if r.expectation_type == "expect_column_values_to_be_unique":
            dup = duplicate_groups(batch, (r.column,), nulls_equal=False).agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(f"_u{i}")
            )
            stats = dup if stats is None else with_one_row(stats, dup)
    results = [
        F.struct(
            F.lit(r.expectation_type).alias("expectation_type"),
            F.lit(r.column).cast("string").alias("column"),
            _success(r, F.col(f"_u{i}")).alias("success"),
            F.col(f"_u{i}").alias("unexpected_count"),
        )
        for i, r in enumerate(suite.rules)
    ]
    return stats.select(F.array(*results).alias("expectation_results"))


def summarize(results: DataFrame, suite: Suite) -> DataFrame:
    ok = F.aggregate(F.col("expectation_results"), F.lit(0), lambda acc, x: acc + F.when(x["success"], 1).otherwise(0))
    n = F.size("expectation_results")
    return results.select(
        F.lit(suite.name).alias("expectation_suite_name"),
        F.lit(suite.asset).alias("data_asset_name"),
        n.cast("int").alias("evaluated_expectations"),
        ok.cast("int").alias("successful_expectations"),
        "expectation_results",
    ).select(
        "*",
        (F.col("successful_expectations") == F.col("evaluated_expectations")).alias("success"),
        F.when(
            F.col("evaluated_expectations") > 0,
            round_half_up(F.col("successful_expectations").cast("decimal(10,0)") * 100 / F.col("evaluated_expectations"), 2, 5),
        )
        .otherwise(dec("0.00"))
        .cast("decimal(5,2)")
        .alias("success_percent"),
    )


def suite_audit(market: DataFrame, holdings: DataFrame, transactions: DataFrame, settings: Settings = DEFAULT, run_id: str = "manual") -> DataFrame:
    b = batches(market, holdings, transactions, settings)
    frames = [summarize(suite_results(s, b[s.asset]), s) for s in SUITES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        F.lit(run_id).alias("run_id"),
        "expectation_suite_name",
        "data_asset_name",
        "success",
        "evaluated_expectations",
        "successful_expectations",
        "success_percent",
        F.col("expectation_results").cast(RESULT_TYPE).alias("expectation_results"),
    )


def run_checkpoint(audit: DataFrame) -> DataFrame:
    return audit.select(
        F.col("expectation_suite_name").alias("suite_name"),
        F.col("evaluated_expectations").alias("evaluated"),
        F.col("successful_expectations").alias("successful"),
        "success",
        "success_percent",
    )
