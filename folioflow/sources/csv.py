"""Holdings and transactions from CSV exports, read with the declared schema.

The header of the files names the columns; types come from the declared
schema, never from inference. Reading checks the first header for the
required columns and every other file's header against it. Quoted fields may
hold line breaks, and a quoted empty field is an empty text, not NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from .. import schemas
from ..functions.exprs import date_lit
from ..storage import exists

# CSV dialect of the exports: ISO dates, ISO 8601 timestamps with offset, NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# A file whose header differs from the schema fails instead of being read by position.
# A quoted empty field is read as EMPTY: as "" the reader would take it for NULL.
EMPTY = "\0"
READ_OPTIONS = CSV_OPTIONS | {"emptyValue": EMPTY, "multiLine": "true", "enforceSchema": "false"}

REQUIRED = {
    "raw_portfolio_holdings": ("symbol", "shares", "avg_cost"),
    "raw_transactions": ("symbol", "action", "shares", "price", "transaction_date"),
}


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schemas.schema(table))


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files of ``table`` under ``path``; a missing folder gives no rows."""
    if not exists(spark, path):
        return _empty(spark, table)
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    missing = sorted(set(REQUIRED.get(table, ())) - set(header))
    if missing:
        raise ValueError(f"CSV export of {table} lacks required columns: {', '.join(missing)}")
    declared = dict(schemas.TABLE_COLUMNS[table])
    file_schema = StructType.fromDDL(", ".join(f"`{c}` {declared.get(c, 'string')}" for c in header))
    df = spark.read.options(**READ_OPTIONS).schema(file_schema).csv(path)
    texts = {f.name: F.when(F.col(f.name) != EMPTY, F.col(f.name)).when(F.col(f.name).isNotNull(), "") for f in file_schema if f.dataType == StringType()}
    return df.withColumns(texts).select(*[c for c, _ in schemas.TABLE_COLUMNS[table] if c in header])


def read_holdings_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export(spark, path, "raw_portfolio_holdings")


def read_transactions_csv(spark: SparkSession, path: str, start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """Transactions dated within [start_date, end_date]; an absent bound is open."""
    df = read_export(spark, path, "raw_transactions")
    if start_date is not None:
        df = df.where(F.col("transaction_date") >= date_lit(start_date))
    if end_date is not None:
        df = df.where(F.col("transaction_date") <= date_lit(end_date))
    return df


def write_export(df: DataFrame, path: str) -> None:
    """Write rows in the same CSV dialect the readers expect."""
    df.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path)
