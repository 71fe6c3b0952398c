"""Declarative data tests: not-null, unique, range, set, regex, row count and type.

Each table is scanned once per kind of test: all value rules of a table are
folded into one aggregate row, which is then unpivoted into one row per test.
Uniqueness needs a ``groupBy`` on the key, which Spark aggregates map-side,
so a value repeated millions of times never gathers in one task. NULLs are
skipped by value rules; single-column unique tests ignore NULL, while
unique-combination tests treat NULLs as equal.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import CORE_ACTIONS, STORED_ACTIONS
from ..functions.exprs import dec, utc_text
from ..functions.local import literal_frame
from .. import schemas

# Whole-value pattern of a listed symbol: one to five capital letters, nothing after.
SYMBOL_PATTERN = r"\A[A-Z]{1,5}\z"


@dataclasses.dataclass(frozen=True)
class Test:
    table: str
    kind: str  # not_null | unique | unique_combination_of_columns | accepted_range | accepted_values
    columns: tuple[str, ...]
    min_value: str | None = None
    max_value: str | None = None
    values: tuple[str, ...] = ()

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    def failing(self) -> Column:
        """Predicate of a failing row for row-level tests."""
        c = F.col(self.columns[0])
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_range":
            bad = F.lit(False)
            if self.min_value is not None:
                bad = bad | (c < dec(self.min_value))
            if self.max_value is not None:
                bad = bad | (c > dec(self.max_value))
            return c.isNotNull() & bad
        if self.kind == "accepted_values":
            return c.isNotNull() & ~c.isin(*self.values)
        raise ValueError(self.kind)


def _nn(table: str, *cols: str) -> list[Test]:
    return [Test(table, "not_null", (c,)) for c in cols]


# The declared tests of the four raw tables, in declaration order.
SOURCE_TESTS: tuple[Test, ...] = (
    *_nn("raw_market_data", "id", "symbol", "price", "timestamp"),
    Test("raw_market_data", "unique", ("id",)),
    Test("raw_market_data", "accepted_range", ("price",), "0", "50000"),
    Test("raw_market_data", "unique_combination_of_columns", ("symbol", "timestamp")),
    *_nn("raw_portfolio_holdings", "id", "symbol", "shares", "avg_cost"),
    Test("raw_portfolio_holdings", "unique", ("id",)),
    Test("raw_portfolio_holdings", "accepted_range", ("shares",), "0", None),
    Test("raw_portfolio_holdings", "accepted_range", ("avg_cost",), "0", None),
    Test("raw_portfolio_holdings", "unique_combination_of_columns", ("account_id", "symbol")),
    *_nn("raw_transactions", "transaction_id", "transaction_date", "symbol", "action", "shares", "price"),
    Test("raw_transactions", "unique", ("transaction_id",)),
    Test("raw_transactions", "accepted_values", ("action",), values=CORE_ACTIONS),
    Test("raw_transactions", "accepted_range", ("shares",), "0", None),
    Test("raw_transactions", "accepted_range", ("price",), "0", None),
    *_nn("data_quality_checks", "id", "table_name", "check_name", "check_result"),
    Test("data_quality_checks", "unique", ("id",)),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rows_from_metrics(agg_row: DataFrame, entries: list[dict[str, Column]]) -> DataFrame:
    """Unpivot one aggregate row into one row per entry (each a dict of columns)."""
    return agg_row.select(F.explode(F.array(*[F.struct(*[v.alias(k) for k, v in e.items()]) for e in entries])).alias("_e")).select("_e.*")


def duplicate_groups(df: DataFrame, cols: tuple[str, ...], nulls_equal: bool) -> DataFrame:
    """Key values occurring more than once, with their row counts."""
    rows = df.select(*cols)
    if not nulls_equal:
        for c in cols:
            rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)


def duplicate_summary(df: DataFrame, cols: tuple[str, ...], nulls_equal: bool) -> DataFrame:
    g = duplicate_groups(df, cols, nulls_equal)
    return g.agg(F.count(F.lit(1)).alias("duplicated_values"), F.coalesce(F.sum("_n"), F.lit(0)).alias("duplicated_rows"))


# ---------------------------------------------------------------- table profiles


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every column of each table (one scan per table)."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        row = df.agg(*aggs)
        entries = [
            {
                "table_name": F.lit(name),
                "column_name": F.lit(c),
                "rows": F.col("_rows"),
                "nulls": F.col(f"_n{i}"),
                "passed": F.col(f"_n{i}") == 0,
            }
            for i, c in enumerate(df.columns)
        ]
        frames.append(_rows_from_metrics(row, entries))
    return _union(frames)


# Identifier and natural-key tests of the raw tables.
KEY_TESTS = (
    ("raw_market_data", ("id",)),
    ("raw_market_data", ("symbol", "timestamp")),
    ("raw_portfolio_holdings", ("id",)),
    ("raw_portfolio_holdings", ("account_id", "symbol")),
    ("raw_transactions", ("transaction_id",)),
    ("data_quality_checks", ("id",)),
)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table, cols in KEY_TESTS:
        s = duplicate_summary(tables[table], cols, nulls_equal=len(cols) > 1)
        frames.append(
            s.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("columns"),
                "duplicated_values",
                F.col("duplicated_rows").cast("bigint").alias("duplicated_rows"),
                (F.col("duplicated_values") == 0).alias("passed"),
            )
        )
    return _union(frames)


# Declared numeric ranges: (table, column, min, max); None is an open bound.
RANGE_TESTS = (
    ("raw_market_data", "price", "0", "50000"),
    ("raw_market_data", "price", "0.01", "100000"),
    ("raw_portfolio_holdings", "shares", "0", None),
    ("raw_portfolio_holdings", "avg_cost", "0", None),
    ("raw_portfolio_holdings", "avg_cost", "0.01", "100000"),
    ("raw_transactions", "shares", "0", None),
    ("raw_transactions", "price", "0", None),
    ("raw_transactions", "price", "0.01", "100000"),
)


def range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in dict.fromkeys(t for t, *_ in RANGE_TESTS):
        tests = [t for t in RANGE_TESTS if t[0] == table]
        aggs = []
        entries = []
        for i, (_, col, lo, hi) in enumerate(tests):
            bad = Test(table, "accepted_range", (col,), lo, hi).failing()
            aggs += [F.count(col).alias(f"_c{i}"), F.count_if(bad).alias(f"_v{i}")]
            entries.append(
                {
                    "table_name": F.lit(table),
                    "column_name": F.lit(col),
                    "min_value": F.lit(None if lo is None else float(lo)).cast("double"),
                    "max_value": F.lit(None if hi is None else float(hi)).cast("double"),
                    "checked": F.col(f"_c{i}"),
                    "violations": F.col(f"_v{i}"),
                    "passed": F.col(f"_v{i}") == 0,
                }
            )
        frames.append(_rows_from_metrics(tables[table].agg(*aggs), entries))
    return _union(frames)


ACTION_SETS = (("core", CORE_ACTIONS), ("stored", STORED_ACTIONS))


def action_set_violations(transactions: DataFrame) -> DataFrame:
    """Per value set: rows outside it and the distinct offending values.

    Actions are first reduced to (action, rows) by a map-side aggregate; the
    set test then runs over distinct actions only.
    """
    per_action = transactions.where(F.col("action").isNotNull()).groupBy("action").agg(F.count(F.lit(1)).alias("_n"))
    frames = []
    for name, values in ACTION_SETS:
        bad = ~F.col("action").isin(*values)
        frames.append(
            per_action.agg(
                F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"),
                F.array_sort(F.collect_list(F.when(bad, F.col("action")))).alias("bad_values"),
            ).select(F.lit(name).alias("value_set"), "violations", "bad_values", (F.col("violations") == 0).alias("passed"))
        )
    return _union(frames)


def symbol_format_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name, df in tables.items():
        sym = F.col("symbol")
        bad = sym.isNotNull() & ~sym.rlike(SYMBOL_PATTERN)
        frames.append(
            df.agg(
                F.count("symbol").alias("checked"),
                F.count_if(bad).alias("violations"),
                F.count_distinct(F.when(bad, sym)).alias("distinct_violations"),
            ).select(F.lit(name).alias("table_name"), "checked", "violations", "distinct_violations", (F.col("violations") == 0).alias("passed"))
        )
    return _union(frames)


# ---------------------------------------------------------------- source tests


def source_test_results(failures: DataFrame, tests: tuple[Test, ...] = SOURCE_TESTS) -> DataFrame:
    """One row per declared test: failing rows and 'pass' or 'warn' (failures never stop a run).

    ``failures`` holds the failing values of the tests with their row counts,
    so no table is read again to count them.
    """
    keys = ["table_name", "test_name", "column_name"]
    declared = literal_frame(
        failures.sparkSession, [(t.table, t.kind, t.column_name) for t in tests], "table_name string, test_name string, column_name string"
    )
    counts = failures.groupBy(*keys).agg(F.sum("rows").alias("failures"))
    found = F.coalesce("failures", F.lit(0)).cast("bigint")
    return declared.join(counts, keys, "left").select(
        *keys, found.alias("failures"), F.when(found == 0, F.lit("pass")).otherwise(F.lit("warn")).alias("status")
    )


def as_text(col: Column, data_type) -> Column:
    """A value as text: decimals at full scale, timestamps with microseconds."""
    name = data_type.typeName()
    if name == "timestamp":
        return utc_text(col)
    if name == "timestamp_ntz":
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def row_test_failures(df: DataFrame, table: str, tests: list[Test]) -> DataFrame:
    """Failing values of all row-level tests of one table, from one scan.

    Each row yields one entry per test it fails (usually none); a single
    grouped count then gives the rows per failing value.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for t in tests:
        c = t.columns[0]
        value = F.lit(None).cast("string") if t.kind == "not_null" else as_text(F.col(c), types[c])
        entries.append(
            F.when(
                t.failing(),
                F.struct(F.lit(t.kind).alias("test_name"), F.lit(t.column_name).alias("column_name"), value.alias("failing_value")),
            )
        )
    failures = df.select(F.explode(F.array_compact(F.array(*entries))).alias("_f")).select("_f.*")
    return failures.groupBy("test_name", "column_name", "failing_value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), "test_name", "column_name", "failing_value", "rows"
    )


def test_failures(df: DataFrame, t: Test) -> DataFrame:
    """Failing values of one test with their row counts (no rows when it passes)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    head = [F.lit(t.table).alias("table_name"), F.lit(t.kind).alias("test_name"), F.lit(t.column_name).alias("column_name")]
    if t.kind == "not_null":
        return df.where(t.failing()).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0).select(
            *head, F.lit(None).cast("string").alias("failing_value"), "rows"
        )
    if t.kind in ("unique", "unique_combination_of_columns"):
        g = duplicate_groups(df, t.columns, nulls_equal=t.kind != "unique")
        value = F.concat_ws("|", *[F.coalesce(as_text(F.col(c), types[c]), F.lit("")) for c in t.columns])
        if len(t.columns) == 1:
            value = as_text(F.col(t.columns[0]), types[t.columns[0]])
        return g.select(*head, value.alias("failing_value"), F.col("_n").alias("rows"))
    c = t.columns[0]
    return (
        df.where(t.failing())
        .groupBy(as_text(F.col(c), types[c]).alias("failing_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(*head, "failing_value", "rows")
    )


# ---------------------------------------------------------------- schema and row counts


def schema_conformance(actual: dict[str, StructType]) -> list[tuple]:
    """Rows of (table, column, expected, actual, success) from file footers only."""
    rows = []
    for table, columns in schemas.TABLE_COLUMNS.items():
        found = {f.name: f.dataType.simpleString() for f in actual[table].fields} if table in actual else {}
        for name, expected in columns:
            got = found.get(name)
            rows.append((table, name, expected, got, got == expected))
    return rows


SCHEMA_CONFORMANCE_DDL = "table_name string, column_name string, expected_type string, actual_type string, success boolean"


def schema_conformance_frame(spark: SparkSession, actual: dict[str, StructType]) -> DataFrame:
    return literal_frame(spark, schema_conformance(actual), SCHEMA_CONFORMANCE_DDL)


def row_count_expectation(df: DataFrame, name: str, lo: int, hi: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("batch_name"),
        "rows",
        F.lit(lo).cast("bigint").alias("min_value"),
        F.lit(hi).cast("bigint").alias("max_value"),
        ((F.col("rows") >= lo) & (F.col("rows") <= hi)).alias("success"),
    )
