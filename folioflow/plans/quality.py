"""Quality jobs: scored checks, source tests, expectation suites, constraint splits.

Jobs that must leave a record (history rows, failure tables, audit rows,
quarantines) write under the session's shared work folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import ntz_lit, round_half_up
from ..operators import constraints as C
from ..operators import expectations as E
from ..operators import quality as Q
from ..operators import suites as S
from ..session import work_dir
from ..sources.tables import Tables, read_file_schema
from ..storage import KeyedStore, exists, materialize

HISTORY_COLUMNS = (
    "id",
    "check_name",
    "table_name",
    "check_result",
    "accuracy_percentage",
    "total_records",
    "error_details",
    "check_timestamp",
    "dag_run_id",
    "task_id",
)

# ---------------------------------------------------------------- scored checks


def _stats(spark: SparkSession, folder: str, settings: Settings):
    t = Tables(spark, folder)
    return Q.market_stats(t.market, settings), Q.holdings_stats(t.holdings, settings), Q.transaction_stats(t.transactions, settings)


def check_freshness_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of recent price rows observed within the freshness window."""
    return Q.freshness_check(Q.market_stats(Tables(spark, folder).market, settings), settings)


def check_price_validity_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of today's and yesterday's prices inside the inclusive valid range."""
    return Q.price_validity_check(Q.market_stats(Tables(spark, folder).market, settings), settings)


def check_portfolio_consistency_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of held positions with positive shares and positive cost."""
    return Q.consistency_check(Q.holdings_stats(Tables(spark, folder).holdings, settings), settings)


def check_transaction_integrity_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of valid action, shares, price and date components over the last year."""
    return Q.integrity_check(Q.transaction_stats(Tables(spark, folder).transactions, settings), settings)


def check_completeness_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whether today's prices, held positions and recent transactions exist in minimum numbers."""
    return Q.completeness_check(*_stats(spark, folder, settings), settings)


def run_all_checks_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """The five scored checks together; a check that cannot run becomes a failed row with its message."""
    t = Tables(spark, folder)
    return Q.run_all_checks(t.market, t.holdings, t.transactions, settings)


def history_rows(checks: DataFrame, settings: Settings = DEFAULT, dag_run_id: str = "manual", task_id: str = "run_quality_checks") -> DataFrame:
    """Quality-history rows for a run's check results; table looked up by check name."""
    lookup = F.create_map(*[x for k, v in Q.CHECK_TABLES.items() for x in (F.lit(k), F.lit(v))])
    run_key = f"{dag_run_id}|{task_id}|{settings.as_of.isoformat()}"
    return checks.select(
        F.sha2(F.concat_ws("|", F.lit(run_key), F.col("check_name")), 256).alias("id"),
        "check_name",
        F.coalesce(lookup[F.col("check_name")], F.lit("unknown")).alias("table_name"),
        F.col("passed").alias("check_result"),
        round_half_up(F.col("accuracy").cast("decimal(20,10)"), 2, 5).alias("accuracy_percentage"),
        F.col("total_records").cast("int").alias("total_records"),
        F.col("error").alias("error_details"),
        ntz_lit(settings.as_of).alias("check_timestamp"),
        F.lit(dag_run_id).alias("dag_run_id"),
        F.lit(task_id).alias("task_id"),
    )


def quality_history_store(spark: SparkSession, path: str) -> KeyedStore:
    from .. import schemas

    return KeyedStore(spark, path, list(HISTORY_COLUMNS), ["id"], schema=schemas.schema("data_quality_checks"))


def log_quality_results(checks: DataFrame, store: KeyedStore, settings: Settings = DEFAULT, dag_run_id: str = "manual", task_id: str = "run_quality_checks") -> DataFrame:
    """Append a run's results to the quality history; a rerun of the run adds nothing."""
    return store.append_unseen(history_rows(checks, settings, dag_run_id, task_id))


def log_quality_results_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, dag_run_id: str = "manual", task_id: str = "run_quality_checks", root: str | None = None) -> DataFrame:
    """Append the five check results of a run to a quality history, table looked up by check name."""
    store = quality_history_store(spark, root or work_dir(spark, "quality_history"))
    return log_quality_results(run_all_checks_job(spark, folder, settings), store, settings, dag_run_id, task_id)


def quality_check_run(market: DataFrame, holdings: DataFrame, transactions: DataFrame, store: KeyedStore, settings: Settings = DEFAULT, dag_run_id: str = "manual") -> DataFrame:
    """Run, log and summarise the five checks; the summary carries the gate decision."""
    checks = Q.run_all_checks(market, holdings, transactions, settings)
    log_quality_results(checks, store, settings, dag_run_id)
    return Q.quality_summary(checks, settings)


def quality_check_run_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Run, log and summarise the five scored checks; the summary carries the gate decision."""
    t = Tables(spark, folder)
    store = quality_history_store(spark, root or work_dir(spark, "quality_history"))
    return quality_check_run(t.market, t.holdings, t.transactions, store, settings)


# ---------------------------------------------------------------- source tests and profiles

SOURCE_TABLES = ("raw_market_data", "raw_portfolio_holdings", "raw_transactions", "data_quality_checks")


def _tables(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {n: getattr(t, n) for n in names}


def null_counts_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """NULLs per column of the price, holdings, transaction and quality-history tables."""
    return E.null_counts(_tables(spark, folder))


def duplicate_keys_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Duplicated identifiers and natural keys, counted as values and as rows."""
    return E.duplicate_keys(_tables(spark, folder))


def range_violations_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Values outside the declared numeric ranges of prices, shares and costs."""
    return E.range_violations(_tables(spark, folder, SOURCE_TABLES[:3]))


def action_set_violations_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Transactions whose action lies outside the core or the stored action set."""
    return E.action_set_violations(Tables(spark, folder).transactions)


def symbol_format_violations_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Symbols that are not one to five capital letters, per table."""
    return E.symbol_format_violations(_tables(spark, folder, SOURCE_TABLES[:3]))


def run_source_tests_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """All declared source tests, one result row each; failing rows are stored per test under ``root``."""
    return E.source_test_results(store_failures(_tables(spark, folder), root or work_dir(spark, "source_test_failures")))


def store_failures(tables: dict[str, DataFrame], root: str, tests=E.SOURCE_TESTS) -> DataFrame:
    """Write the failing values of each test to a table of its own; return them all.

    Row-level tests of a table share one scan; each uniqueness test is one
    grouped count. Everything is written by one job, partitioned by test, so
    each test's table is the folder ``test=<table>__<test>__<column>``.
    """
    frames = []
    for table in dict.fromkeys(t.table for t in tests):
        row_tests = [t for t in tests if t.table == table and t.kind in ("not_null", "accepted_range", "accepted_values")]
        if row_tests:
            frames.append(E.row_test_failures(tables[table], table, row_tests))
        for t in tests:
            if t.table == table and t.kind in ("unique", "unique_combination_of_columns"):
                frames.append(E.test_failures(tables[table], t))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out = out.withColumn(
        "test", F.concat_ws("__", "table_name", "test_name", F.regexp_replace("column_name", "[^A-Za-z0-9]+", "_"))
    )
    out.write.mode("overwrite").partitionBy("test").parquet(root)
    spark = out.sparkSession
    back = spark.read.schema(out.drop("test").schema).parquet(root) if exists(spark, root) else out.drop("test")
    return back.select("table_name", "test_name", "column_name", "failing_value", F.col("rows").cast("bigint").alias("rows"))


def store_failures_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Keep the failing values of every source test, one table per test."""
    return store_failures(_tables(spark, folder), work_dir(spark, "test_failures"))


def row_count_expectations_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT, price_bounds: tuple[int, int] = (1, 10000), holding_bounds: tuple[int, int] = (1, 1000)
) -> DataFrame:
    """Row counts of today's price batch and of the held positions against their bounds."""
    t = Tables(spark, folder)
    b = S.batches(t.market, t.holdings, t.transactions, settings)
    return E.row_count_expectation(b["raw_market_data"], "prices", *price_bounds).unionByName(
        E.row_count_expectation(b["raw_portfolio_holdings"], "holdings", *holding_bounds)
    )


def schema_conformance_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Declared columns and types of every raw table against the file footers (no row scan)."""
    from .. import schemas

    from concurrent.futures import ThreadPoolExecutor

    def footer(name):
        try:
            return name, read_file_schema(spark, folder, name)
        except Exception:  # a missing table reports every column as missing
            return name, None

    # Footer reads are independent small jobs; submit them together.
    with ThreadPoolExecutor(max_workers=len(schemas.TABLE_COLUMNS)) as pool:
        found = dict(pool.map(footer, schemas.TABLE_COLUMNS))
    return E.schema_conformance_frame(spark, {k: v for k, v in found.items() if v is not None})


def suite_audit_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT, run_id: str = "manual", out: str | None = None) -> DataFrame:
    """Run the three suites and append one audit row per suite to the audit table."""
    t = Tables(spark, folder)
    audit = S.suite_audit(t.market, t.holdings, t.transactions, settings, run_id).withColumn(
        "audit_timestamp", ntz_lit(settings.as_of)
    )
    path = out or work_dir(spark, "data_quality_audits")
    batch_dir = os.path.join(path, f"batch={uuid.uuid4().hex}")
    written = materialize(audit, batch_dir)
    return written.drop("audit_timestamp")


def run_checkpoint_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Run the three expectation suites on today's batches and report each suite's score."""
    return S.run_checkpoint(suite_audit_job(spark, folder, settings))


# ---------------------------------------------------------------- batch verdicts


def validate_batch(batch: DataFrame, required: tuple[str, ...], bad: dict[str, object]) -> DataFrame:
    """One verdict row: valid when non-empty, complete and free of bad rows.

    Missing columns come from the schema alone; the counts are one aggregate.
    """
    missing = sorted(set(required) - set(batch.columns))
    counts = [F.count(F.lit(1)).alias("rows")]
    counts += [F.lit(0).cast("bigint").alias(k) if missing else F.count_if(pred).alias(k) for k, pred in bad.items()]
    verdict = (F.col("rows") > 0) & F.lit(not missing)
    for k in bad:
        verdict = verdict & (F.col(k) == 0)
    miss = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    return batch.agg(*counts).select(verdict.alias("valid"), "rows", *bad.keys(), miss.alias("missing_columns"))


def validate_holdings(batch: DataFrame) -> DataFrame:
    """Verdict on a holdings batch; NULL shares or costs pass."""
    return validate_batch(
        batch,
        ("symbol", "shares", "avg_cost"),
        {"negative_shares": F.col("shares") < 0, "nonpositive_costs": F.col("avg_cost") <= 0}
        if {"shares", "avg_cost"} <= set(batch.columns)
        else {"negative_shares": F.lit(False), "nonpositive_costs": F.lit(False)},
    )


def validate_transactions(batch: DataFrame) -> DataFrame:
    """Verdict on a transaction batch; a NULL action fails."""
    from ..config import CORE_ACTIONS

    pred = ~F.coalesce(F.col("action").isin(*CORE_ACTIONS), F.lit(False)) if "action" in batch.columns else F.lit(False)
    return validate_batch(batch, ("symbol", "action", "shares", "price", "transaction_date"), {"invalid_actions": pred})


def validate_holdings_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whole-batch verdict on the holdings table before it may replace the snapshot."""
    return validate_holdings(Tables(spark, folder).holdings)


def validate_transactions_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whole-batch verdict on the transaction table before it may be appended."""
    return validate_transactions(Tables(spark, folder).transactions)


# ---------------------------------------------------------------- constraint splits


def enforce(df: DataFrame, rules, out: str) -> DataFrame:
    """Check every row, write accepted and rejected rows in one pass, return the checked rows."""
    checked = C.check_rows(df, rules)
    checked.write.mode("overwrite").partitionBy("accepted").parquet(out)
    # The declared schema types the partition column and covers an empty input.
    return df.sparkSession.read.schema(checked.schema).parquet(out)


def _enforce_table(spark: SparkSession, folder: str, table: str, settings: Settings, keep: tuple[str, ...]) -> DataFrame:
    df = getattr(Tables(spark, folder), table)
    out = enforce(df, C.RULES[table](settings), work_dir(spark, f"checked_{table}"))
    return out.select(*keep, "accepted", "failed_rules")


def enforce_price_constraints_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Check price rows against the stored table's rules, naming each failed rule; write both splits."""
    return _enforce_table(spark, folder, "raw_market_data", settings, ("id",))


def enforce_holding_constraints_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Check holdings rows against the stored table's rules; write accepted and rejected rows."""
    return _enforce_table(spark, folder, "raw_portfolio_holdings", settings, ("id",))


def enforce_transaction_constraints_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Check transaction rows against the stored table's rules; write accepted and rejected rows."""
    return _enforce_table(
        spark, folder, "raw_transactions", settings, ("transaction_id", "account_id", "transaction_date", "symbol", "action")
    )


def enforce_indicator_constraints_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Check indicator rows against the stored table's NOT NULL and length rules; write accepted and rejected rows."""
    return _enforce_table(spark, folder, "raw_economic_indicators", settings, ("id",))


def enforce_run_constraints_job(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Check run-log rows against NOT NULL, length and allowed-status rules; write accepted and rejected rows."""
    return _enforce_table(spark, folder, "job_runs", settings, ("id",))



# Expected-result SQL (DuckDB, default settings) stating what the profiles and verdicts return.
def _null_counts_sql() -> str:
    from .. import schemas

    parts = []
    for table in SOURCE_TABLES:
        for col, _ in schemas.TABLE_COLUMNS[table]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) FILTER (WHERE \"{col}\" IS NULL) AS nulls, COUNT(*) FILTER (WHERE \"{col}\" IS NULL) = 0 AS passed FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()


def _dup_sql(table: str, cols: tuple[str, ...]) -> str:
    keys = ", ".join(f'"{c}"' for c in cols)
    where = "" if len(cols) > 1 else f' WHERE "{cols[0]}" IS NOT NULL'
    return (
        f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS columns, COUNT(*) AS duplicated_values, "
        f"CAST(COALESCE(SUM(n), 0) AS BIGINT) AS duplicated_rows, COUNT(*) = 0 AS passed "
        f"FROM (SELECT {keys}, COUNT(*) AS n FROM {table}{where} GROUP BY {keys} HAVING COUNT(*) > 1)"
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(_dup_sql(t, c) for t, c in E.KEY_TESTS)

SYMBOL_FORMAT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(symbol) AS checked, "
    f"COUNT(*) FILTER (WHERE symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[A-Z]{{1,5}}')) AS violations, "
    f"COUNT(DISTINCT symbol) FILTER (WHERE symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[A-Z]{{1,5}}')) AS distinct_violations, "
    f"COUNT(*) FILTER (WHERE symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[A-Z]{{1,5}}')) = 0 AS passed FROM {t}"
    for t in SOURCE_TABLES[:3]
)

ROW_COUNT_EXPECTATIONS_SQL = """
SELECT 'prices' AS batch_name, COUNT(*) AS rows, CAST(1 AS BIGINT) AS min_value, CAST(10000 AS BIGINT) AS max_value,
       COUNT(*) BETWEEN 1 AND 10000 AS success
FROM raw_market_data WHERE "timestamp" >= TIMESTAMPTZ '2025-12-30 00:00:00+00'
UNION ALL
SELECT 'holdings', COUNT(*), 1, 1000, COUNT(*) BETWEEN 1 AND 1000 FROM raw_portfolio_holdings WHERE shares > 0
"""

VALIDATE_HOLDINGS_SQL = """
SELECT COUNT(*) > 0 AND COUNT(*) FILTER (WHERE shares < 0) = 0 AND COUNT(*) FILTER (WHERE avg_cost <= 0) = 0 AS valid,
       COUNT(*) AS rows, COUNT(*) FILTER (WHERE shares < 0) AS negative_shares,
       COUNT(*) FILTER (WHERE avg_cost <= 0) AS nonpositive_costs, CAST([] AS VARCHAR[]) AS missing_columns
FROM raw_portfolio_holdings
"""

VALIDATE_TRANSACTIONS_SQL = """
SELECT COUNT(*) > 0 AND COUNT(*) FILTER (WHERE action IS NULL OR action NOT IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')) = 0 AS valid,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE action IS NULL OR action NOT IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')) AS invalid_actions,
       CAST([] AS VARCHAR[]) AS missing_columns
FROM raw_transactions
"""

CHECK_FRESHNESS_SQL = """
SELECT 'market_data_freshness' AS check_name, accuracy >= 95 AS passed, accuracy, total_records,
       MAP {'fresh_records': CAST(fresh AS DOUBLE), 'threshold_hours': 24.0} AS details
FROM (SELECT COUNT(*) AS total_records,
             COUNT(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-12-30 23:00:00+00') AS fresh,
             CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-12-30 23:00:00+00') AS DOUBLE) / COUNT(*) * 100 ELSE 0.0 END AS accuracy
      FROM raw_market_data WHERE "timestamp" >= TIMESTAMPTZ '2025-12-29 00:00:00+00')
"""

CHECK_PRICE_VALIDITY_SQL = """
SELECT 'price_validity' AS check_name, accuracy >= 99 AS passed, accuracy, total_records,
       MAP {'valid_records': CAST(valid AS DOUBLE), 'zero_negative_prices': CAST(nonpos AS DOUBLE),
            'avg_price': COALESCE(avg_price, 0.0), 'min_price': COALESCE(min_price, 0.0), 'max_price': COALESCE(max_price, 0.0)} AS details
FROM (SELECT COUNT(*) AS total_records,
             COUNT(*) FILTER (WHERE price BETWEEN 0.01 AND 50000) AS valid,
             COUNT(*) FILTER (WHERE price <= 0) AS nonpos,
             CAST(AVG(price) AS DOUBLE) AS avg_price, CAST(MIN(price) AS DOUBLE) AS min_price, CAST(MAX(price) AS DOUBLE) AS max_price,
             CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE price BETWEEN 0.01 AND 50000) AS DOUBLE) / COUNT(*) * 100 ELSE 0.0 END AS accuracy
      FROM raw_market_data WHERE "timestamp" >= TIMESTAMPTZ '2025-12-30 00:00:00+00')
"""

CHECK_PORTFOLIO_CONSISTENCY_SQL = """
SELECT 'portfolio_consistency' AS check_name, accuracy >= 99 AS passed, accuracy, total_records,
       MAP {'unique_symbols': CAST(syms AS DOUBLE), 'large_positions': CAST(large AS DOUBLE),
            'negative_shares': CAST(total_records - ps AS DOUBLE), 'negative_costs': CAST(total_records - pc AS DOUBLE)} AS details
FROM (SELECT COUNT(*) AS total_records, COUNT(*) FILTER (WHERE shares > 0) AS ps, COUNT(*) FILTER (WHERE avg_cost > 0) AS pc,
             COUNT(DISTINCT symbol) AS syms, COUNT(*) FILTER (WHERE shares * avg_cost > 1000000) AS large,
             CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE shares > 0) + COUNT(*) FILTER (WHERE avg_cost > 0) AS DOUBLE) / (2 * COUNT(*)) * 100 ELSE 0.0 END AS accuracy
      FROM raw_portfolio_holdings WHERE shares > 0)
"""

CHECK_TRANSACTION_INTEGRITY_SQL = """
SELECT 'transaction_integrity' AS check_name, accuracy >= 98 AS passed, accuracy, total_records,
       MAP {'valid_actions': CAST(va AS DOUBLE), 'positive_shares': CAST(ps AS DOUBLE),
            'positive_prices': CAST(pp AS DOUBLE), 'valid_dates': CAST(vd AS DOUBLE)} AS details
FROM (SELECT COUNT(*) AS total_records,
             COUNT(*) FILTER (WHERE action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')) AS va,
             COUNT(*) FILTER (WHERE shares > 0) AS ps, COUNT(*) FILTER (WHERE price > 0) AS pp,
             COUNT(*) FILTER (WHERE transaction_date <= DATE '2025-12-31') AS vd,
             CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT'))
                  + COUNT(*) FILTER (WHERE shares > 0) + COUNT(*) FILTER (WHERE price > 0)
                  + COUNT(*) FILTER (WHERE transaction_date <= DATE '2025-12-31') AS DOUBLE) / (4 * COUNT(*)) * 100 ELSE 0.0 END AS accuracy
      FROM raw_transactions WHERE transaction_date >= DATE '2024-12-31')
"""

CHECK_COMPLETENESS_SQL = """
SELECT 'data_completeness' AS check_name, accuracy >= 66 AS passed, accuracy, md + ph + tx AS total_records,
       MAP {'market_data': CAST(md AS DOUBLE), 'portfolio_holdings': CAST(ph AS DOUBLE), 'transactions': CAST(tx AS DOUBLE)} AS details
FROM (SELECT md, ph, tx, CAST((CASE WHEN md >= 1 THEN 1 ELSE 0 END) + (CASE WHEN ph >= 1 THEN 1 ELSE 0 END) + 1 AS DOUBLE) * 100 / 3 AS accuracy
      FROM (SELECT (SELECT COUNT(*) FROM raw_market_data WHERE "timestamp" >= TIMESTAMPTZ '2025-12-31 00:00:00+00') AS md,
                   (SELECT COUNT(*) FROM raw_portfolio_holdings WHERE shares > 0) AS ph,
                   (SELECT COUNT(*) FROM raw_transactions WHERE transaction_date >= DATE '2025-12-01') AS tx))
"""

RUN_ALL_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT *, CAST(NULL AS VARCHAR) AS error FROM ({q})"
    for q in (CHECK_FRESHNESS_SQL, CHECK_PRICE_VALIDITY_SQL, CHECK_PORTFOLIO_CONSISTENCY_SQL, CHECK_TRANSACTION_INTEGRITY_SQL, CHECK_COMPLETENESS_SQL)
)

QUALITY_CHECK_RUN_SQL = (
    "SELECT CAST(COUNT(*) AS INTEGER) AS total_checks, CAST(COUNT(*) FILTER (WHERE passed) AS INTEGER) AS passed_checks, "
    "CAST(COUNT(*) FILTER (WHERE NOT passed) AS INTEGER) AS failed_checks, "
    "CAST(COUNT(*) FILTER (WHERE passed) AS DOUBLE) * 100 / COUNT(*) AS overall_score, "
    "CAST(COUNT(*) FILTER (WHERE passed) AS DOUBLE) * 100 / COUNT(*) >= 60 AS gate_passed FROM (" + RUN_ALL_CHECKS_SQL + ")"
)


def _rules_sql(table: str, rules: list[tuple[str, str]], keep: str) -> str:
    cases = ", ".join(f"CASE WHEN NOT COALESCE({pred}, true) THEN '{name}' END" for name, pred in rules)
    failed = f"list_sort(list_filter([{cases}], lambda x: x IS NOT NULL))"
    return f"SELECT {keep}, len({failed}) = 0 AS accepted, CAST({failed} AS VARCHAR[]) AS failed_rules FROM {table}"


def _nn(c: str) -> tuple[str, str]:
    return f"{c}_not_null", f'"{c}" IS NOT NULL'


def _len(c: str, n: int) -> tuple[str, str]:
    return f"{c}_length", f'length("{c}") <= {n}'


ENFORCE_PRICE_CONSTRAINTS_SQL = _rules_sql(
    "raw_market_data",
    [
        _nn("symbol"), _len("symbol", 20), _nn("price"), ("price_positive", "price > 0"),
        ("price_range", "price BETWEEN 0.01 AND 100000"), ("volume_nonnegative", "volume >= 0"), _nn("timestamp"),
        ("timestamp_not_future", '"timestamp" <= TIMESTAMPTZ \'2025-12-31 23:00:00+00\''), _nn("source"), _len("source", 50),
    ],
    "id",
)

ENFORCE_HOLDING_CONSTRAINTS_SQL = _rules_sql(
    "raw_portfolio_holdings",
    [
        _nn("account_id"), _len("account_id", 100), _nn("symbol"), _len("symbol", 20), _nn("shares"),
        ("shares_nonnegative", "shares >= 0"), _nn("avg_cost"), ("avg_cost_positive", "avg_cost > 0"),
        _len("sector", 100), _len("industry", 100), _len("asset_class", 50), _len("currency", 3),
    ],
    "id",
)

ENFORCE_TRANSACTION_CONSTRAINTS_SQL = _rules_sql(
    "raw_transactions",
    [
        _nn("transaction_id"), _len("transaction_id", 255), _nn("account_id"), _len("account_id", 100),
        _nn("transaction_date"), ("transaction_date_not_future", "transaction_date <= DATE '2025-12-31'"),
        _nn("symbol"), _len("symbol", 20), _nn("action"),
        ("action_allowed", "action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT', 'TRANSFER_IN', 'TRANSFER_OUT')"),
        ("shares_positive", "shares > 0"), ("price_positive", "price > 0"), ("fees_nonnegative", "fees >= 0"),
        ("settlement_not_before_trade", "settlement_date >= transaction_date"),
        _len("currency", 3), _len("exchange", 20), _len("source", 50),
    ],
    "transaction_id, account_id, transaction_date, symbol, action",
)

ENFORCE_INDICATOR_CONSTRAINTS_SQL = _rules_sql(
    "raw_economic_indicators",
    [
        _nn("indicator_name"), _len("indicator_name", 100), _nn("indicator_value"), _nn("indicator_date"),
        _len("frequency", 20), _len("units", 50), _nn("source"), _len("source", 50),
    ],
    "id",
)

ENFORCE_RUN_CONSTRAINTS_SQL = _rules_sql(
    "job_runs",
    [
        _nn("dag_id"), _len("dag_id", 100), _nn("run_id"), _len("run_id", 250), _len("task_id", 100),
        _nn("start_time"), _nn("status"), ("status_allowed", "status IN ('RUNNING', 'SUCCESS', 'FAILED', 'SKIPPED')"),
    ],
    "id",
)


def _range_sql(table: str, col: str, lo: str | None, hi: str | None) -> str:
    bad = " OR ".join(p for p in (f"{col} < {lo}" if lo is not None else "", f"{col} > {hi}" if hi is not None else "") if p)
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({lo if lo is not None else 'NULL'} AS DOUBLE) AS min_value, "
        f"CAST({hi if hi is not None else 'NULL'} AS DOUBLE) AS max_value, COUNT({col}) AS checked, "
        f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND ({bad})) AS violations, "
        f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND ({bad})) = 0 AS passed FROM {table}"
    )


RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(_range_sql(*t) for t in E.RANGE_TESTS)

ACTION_SET_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS value_set, COUNT(*) FILTER (WHERE action NOT IN ({', '.join(repr(v) for v in values)})) AS violations, "
    f"COALESCE(list_sort(list_distinct(list(action) FILTER (WHERE action NOT IN ({', '.join(repr(v) for v in values)})))), CAST([] AS VARCHAR[])) AS bad_values, "
    f"COUNT(*) FILTER (WHERE action NOT IN ({', '.join(repr(v) for v in values)})) = 0 AS passed "
    f"FROM raw_transactions WHERE action IS NOT NULL"
    for name, values in E.ACTION_SETS
)


def _source_test_sql(t) -> str:
    head = f"SELECT '{t.table}' AS table_name, '{t.kind}' AS test_name, '{t.column_name}' AS column_name, "
    c = f'"{t.columns[0]}"'
    if t.kind == "not_null":
        return head + f"COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t.table}"
    if t.kind == "accepted_range":
        bad = " OR ".join(p for p in (f"{c} < {t.min_value}" if t.min_value is not None else "", f"{c} > {t.max_value}" if t.max_value is not None else "") if p)
        return head + f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({bad})) AS failures FROM {t.table}"
    if t.kind == "accepted_values":
        vals = ", ".join(repr(v) for v in t.values)
        return head + f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})) AS failures FROM {t.table}"
    keys = ", ".join(f'"{k}"' for k in t.columns)
    where = f" WHERE {c} IS NOT NULL" if t.kind == "unique" else ""
    return head + f"CAST(COALESCE(SUM(n), 0) AS BIGINT) AS failures FROM (SELECT {keys}, COUNT(*) AS n FROM {t.table}{where} GROUP BY {keys} HAVING COUNT(*) > 1)"


RUN_SOURCE_TESTS_SQL = (
    "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM ("
    + "\nUNION ALL\n".join(_source_test_sql(t) for t in E.SOURCE_TESTS)
    + ")"
)

RUN_CHECKPOINT_SQL = """
WITH p AS (SELECT * FROM raw_market_data WHERE "timestamp" >= TIMESTAMPTZ '2025-12-30 00:00:00+00'),
h AS (SELECT * FROM raw_portfolio_holdings WHERE shares > 0),
t AS (SELECT * FROM raw_transactions WHERE transaction_date >= DATE '2025-12-01'),
r AS (
  SELECT 'raw_market_data_suite' AS suite_name, [
    (SELECT COUNT(*) BETWEEN 1 AND 10000 FROM p),
    (SELECT COUNT(*) FILTER (WHERE symbol IS NULL) = 0 FROM p),
    (SELECT COUNT(*) FILTER (WHERE price IS NULL) = 0 FROM p),
    (SELECT COUNT(*) FILTER (WHERE price IS NOT NULL AND (price < 0.01 OR price > 100000)) = 0 FROM p),
    true, true] AS ok
  UNION ALL
  SELECT 'raw_portfolio_holdings_suite', [
    (SELECT COUNT(*) BETWEEN 1 AND 1000 FROM h),
    (SELECT COUNT(*) FILTER (WHERE symbol IS NULL) = 0 FROM h),
    (SELECT COUNT(*) FILTER (WHERE shares IS NULL) = 0 FROM h),
    (SELECT COUNT(*) FILTER (WHERE shares < 0) = 0 FROM h),
    (SELECT COUNT(*) FILTER (WHERE avg_cost IS NOT NULL AND (avg_cost < 0.01 OR avg_cost > 100000)) = 0 FROM h),
    (SELECT COUNT(*) FILTER (WHERE symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[A-Z]{1,5}')) = 0 FROM h)]
  UNION ALL
  SELECT 'raw_transactions_suite', [
    (SELECT COUNT(*) FILTER (WHERE transaction_id IS NULL) = 0 FROM t),
    (SELECT COALESCE(SUM(n), 0) = 0 FROM (SELECT COUNT(*) AS n FROM t WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1)),
    (SELECT COUNT(*) FILTER (WHERE action IS NOT NULL AND action NOT IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT', 'TRANSFER_IN', 'TRANSFER_OUT')) = 0 FROM t),
    (SELECT COUNT(*) FILTER (WHERE shares < 0) = 0 FROM t),
    (SELECT COUNT(*) FILTER (WHERE price IS NOT NULL AND (price < 0.01 OR price > 100000)) = 0 FROM t)]
)
SELECT suite_name, CAST(len(ok) AS INTEGER) AS evaluated, CAST(len(list_filter(ok, lambda x: x)) AS INTEGER) AS successful,
       len(list_filter(ok, lambda x: x)) = len(ok) AS success,
       CAST(ROUND(CAST(len(list_filter(ok, lambda x: x)) AS DECIMAL(10,0)) * 100 / len(ok), 2) AS DECIMAL(5,2)) AS success_percent
FROM r
"""


def _text_sql(table: str, col: str) -> str:
    from .. import schemas

    kind = dict(schemas.TABLE_COLUMNS[table])[col]
    if kind == "timestamp":
        return f"strftime(timezone('UTC', \"{col}\"), '%Y-%m-%d %H:%M:%S.%f')"
    return f'CAST("{col}" AS VARCHAR)'


def _failure_sql(t) -> str:
    head = f"SELECT '{t.table}' AS table_name, '{t.kind}' AS test_name, '{t.column_name}' AS column_name, "
    c = f'"{t.columns[0]}"'
    if t.kind == "not_null":
        return head + f"CAST(NULL AS VARCHAR) AS failing_value, COUNT(*) AS rows FROM {t.table} WHERE {c} IS NULL HAVING COUNT(*) > 0"
    if t.kind in ("accepted_range", "accepted_values"):
        if t.kind == "accepted_range":
            bad = " OR ".join(p for p in (f"{c} < {t.min_value}" if t.min_value is not None else "", f"{c} > {t.max_value}" if t.max_value is not None else "") if p)
        else:
            bad = f"{c} NOT IN ({', '.join(repr(v) for v in t.values)})"
        text = _text_sql(t.table, t.columns[0])
        return head + f"{text} AS failing_value, COUNT(*) AS rows FROM {t.table} WHERE {c} IS NOT NULL AND ({bad}) GROUP BY {text}"
    keys = ", ".join(f'"{k}"' for k in t.columns)
    if t.kind == "unique":
        text = _text_sql(t.table, t.columns[0])
        where = f" WHERE {c} IS NOT NULL"
    else:
        text = "concat_ws('|', " + ", ".join(f"COALESCE({_text_sql(t.table, k)}, '')" for k in t.columns) + ")"
        where = ""
    return head + f"{text} AS failing_value, COUNT(*) AS rows FROM {t.table}{where} GROUP BY {keys} HAVING COUNT(*) > 1"


STORE_FAILURES_SQL = "\nUNION ALL\n".join(_failure_sql(t) for t in E.SOURCE_TESTS)


def _schema_conformance_sql() -> str:
    from .. import schemas

    expected = ", ".join(f"('{t}', '{c}', '{ty}')" for t, cols in schemas.TABLE_COLUMNS.items() for c, ty in cols)
    return (
        f"WITH expected(table_name, column_name, expected_type) AS (VALUES {expected}), "
        "actual AS (SELECT table_name, column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' "
        "WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' "
        "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
        "ELSE lower(replace(data_type, ' ', '')) END AS actual_type FROM information_schema.columns) "
        "SELECT e.table_name, e.column_name, e.expected_type, a.actual_type, COALESCE(e.expected_type = a.actual_type, false) AS success "
        "FROM expected e LEFT JOIN actual a USING (table_name, column_name)"
    )


SCHEMA_CONFORMANCE_SQL = _schema_conformance_sql()
