"""Reading the raw tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads use the
declared schema, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    reader = spark.read
    if name in schemas.TABLE_COLUMNS:
        reader = reader.schema(schemas.schema(name))
    return reader.parquet(table_path(folder, name))


def read_file_schema(spark: SparkSession, folder: str, name: str):
    """The schema stored in the files themselves (footer only, no row scan)."""
    return spark.read.parquet(table_path(folder, name)).schema


class Tables:
    """Lazy accessor for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    @property
    def market(self) -> DataFrame:
        return self.raw_market_data

    @property
    def holdings(self) -> DataFrame:
        return self.raw_portfolio_holdings

    @property
    def transactions(self) -> DataFrame:
        return self.raw_transactions

    @property
    def landed(self) -> DataFrame:
        return self.landed_responses


def register_views(spark: SparkSession, folder: str, names: list[str] | None = None) -> list[str]:
    """Expose raw tables as temporary views under their own names."""
    registered = []
    for name in names or list(schemas.TABLE_COLUMNS):
        read_table(spark, folder, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def query_tables(spark: SparkSession, folder: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run parameterized SQL over the raw tables of ``folder``.

    Parameters are bound by Spark (named ``:name`` markers), never pasted
    into the text, and the tables are read with their declared schemas.
    """
    register_views(spark, folder)
    return spark.sql(sql, args=args or {})
