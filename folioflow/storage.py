"""Writing tables: overwrite, append only unseen keys, time-partitioned files.

Parquet has no transactions, so every writer follows the same rules: a new
batch is first written to a folder of its own and only then becomes part of
a table; a replaced table gets a new version, which readers see once it is
complete; and a rerun of the same batch adds no rows because keys already
stored are anti-joined away.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from .functions.exprs import utc_date


def materialize(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return what was written, read back.

    Reading back cuts the lineage: later steps depend on the stored files,
    not on recomputing the plan (which may read tables this write changed).
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Reading with the written schema keeps partition column types and covers an empty write.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as that file system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The highest version number used in ``path`` and the folder of its newest complete version."""
    fs, p = _hadoop_path(spark, path)
    found = []
    if fs.exists(p):
        for entry in fs.listStatus(p):
            name = entry.getPath().getName()
            if name.startswith("version="):
                folder = f"{path.rstrip('/')}/{name}"
                found.append((int(name.removeprefix("version=")), folder, exists(spark, f"{folder}/_SUCCESS")))
    complete = [v for v in found if v[2]]
    return max([v[0] for v in found], default=0), max(complete)[1] if complete else None


def next_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version of the table in ``path``; readers see it once its write has ended."""
    return f"{path.rstrip('/')}/version={_versions(spark, path)[0] + 1:06d}"


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a replaced table, None before the first."""
    folder = _versions(spark, path)[1]
    return None if folder is None else spark.read.parquet(folder)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Name of the newest complete version of a replaced table, None before the first."""
    folder = _versions(spark, path)[1]
    return None if folder is None else os.path.basename(folder)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table in ``path`` and return what was written.

    The version before stays readable: a write that stops halfway leaves no
    complete version, so :func:`current_table` goes on giving the old rows.
    Old versions are left for the readers that still use them.
    """
    return materialize(df, next_version(df.sparkSession, path))


@contextmanager
def staged(df: DataFrame, table_path: str) -> Iterator[DataFrame]:
    """``df`` computed once into a folder beside ``table_path``, which is removed at the end."""
    path = f"{table_path.rstrip('/')}-staging-{uuid.uuid4().hex}"
    try:
        yield materialize(df, path)
    finally:
        fs, p = _hadoop_path(df.sparkSession, path)
        fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], largest: bool = False) -> DataFrame:
    """One row per key: the smallest (or largest) by ``order``, all columns kept.

    An aggregate of ``min(struct(order..., rest...))`` with partial
    aggregation, so a key repeated many times never gathers in one task.
    ``order`` must end in a column unique within a key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = (F.max if largest else F.min)(packed).alias("_pick")
    return df.groupBy(*keys).agg(agg).select(*[F.col(k) for k in keys], *[F.col(f"_pick.{c}").alias(c) for c in order + rest]).select(*df.columns)


class KeyedStore:
    """An append-only table with a key: read-only base tables plus appended batches.

    Each append goes into its own sub-folder ``batch=<id>`` of ``log_path``;
    reading the store unions the base tables with every committed batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        columns: list[str],
        keys: list[str],
        base: list[DataFrame] | None = None,
        range_key: str | None = None,
        schema=None,
    ):
        """``range_key``, a key column such as an observation time, lets an
        append read only the stored keys inside the batch's range of that
        column: a matching key must hold an equal value, so nothing outside
        the range can match, and Parquet statistics skip the rest."""
        self.spark = spark
        self.log_path = log_path
        self.columns = list(columns)
        self.keys = list(keys)
        self.base = list(base or [])
        self.range_key = range_key
        self.schema = schema

    def appended(self) -> DataFrame | None:
        if not exists(self.spark, self.log_path):
            return None
        return self.spark.read.parquet(self.log_path).select(*self.columns)

    def read(self) -> DataFrame:
        parts = [b.select(*self.columns) for b in self.base]
        log = self.appended()
        if log is not None:
            parts.append(log)
        if not parts:
            if self.schema is None:
                raise ValueError("empty store without a base table or a schema")
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def known_keys(self) -> DataFrame | None:
        parts = [b.select(*self.keys) for b in self.base]
        log = self.appended()
        if log is not None:
            parts.append(log.select(*self.keys))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_unseen(self, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Append the rows whose key the store lacks; return exactly those rows.

        ``batch`` must already hold one row per key. It is computed once, into
        a staging folder beside the store, and compared with the store from
        there by :func:`unseen`. The new rows are read back from their own
        folder, so the result does not change when the store grows afterwards.
        """
        name = batch_id or uuid.uuid4().hex
        batch_dir = os.path.join(self.log_path, f"batch={name}")
        known = self.known_keys()
        if known is None:
            return materialize(batch.select(*self.columns), batch_dir)
        with staged(batch.select(*self.columns), self.log_path) as new_rows:
            if self.range_key is not None:
                known = within_range(known, new_rows, self.range_key)
            if known is not None:
                new_rows = unseen(new_rows, known, self.keys)
            return materialize(new_rows.select(*self.columns), batch_dir)


# Keys of a batch that may pass through the driver to every executor.
FEW_KEYS = 20_000


def unseen(batch: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a stored ``batch`` whose key is not among the ``known`` ones.

    Of the known keys, only those a small batch also has take part in the
    comparison; the batch is broadcast to find them, so the store is not
    shuffled. A larger batch and the known keys are both shuffled and merged:
    neither is gathered in one place, however large they grow.
    """
    if batch.count() > FEW_KEYS:
        return batch.join(known.hint("merge"), keys, "left_anti")
    known = known.join(batch.select(*keys), keys, "left_semi")
    return batch.join(known, keys, "left_anti")


def within_range(rows: DataFrame, batch: DataFrame, column: str) -> DataFrame | None:
    """``rows`` whose ``column`` lies within the batch's min and max (None if the batch is empty).

    The two bounds are one aggregate row; as literals they reach the Parquet
    scan as pushed filters. Timestamps travel as epoch microseconds, so no
    time zone is involved.
    """
    is_ts = isinstance(batch.schema[column].dataType, TimestampType)
    value = F.unix_micros(column) if is_ts else F.col(column)
    lo, hi = batch.agg(F.min(value), F.max(value)).first()
    if lo is None:
        return None
    lit = (lambda v: F.timestamp_micros(F.lit(v))) if is_ts else F.lit
    return rows.where(F.col(column).between(lit(lo), lit(hi)))


def with_year_month(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add year and month of ``ts`` in UTC (half-open month ranges)."""
    d = utc_date(ts)
    return df.withColumns({"year": F.year(d), "month": F.month(d)})


def write_time_partitioned(df: DataFrame, path: str, ts: str = "timestamp", sort_by: tuple[str, ...] = ("symbol", "timestamp"), mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by year and month of ``ts``, sorted within files.

    Rows are range-partitioned on (year, month, sort keys) before the write:
    each task writes one or a few partition folders, a busy month of a hot
    symbol is spread over several tasks instead of one, and the sort inside
    each task gives files ordered by symbol and time, which keeps Parquet
    min/max statistics selective.
    """
    parts = with_year_month(df, ts)
    (
        parts.repartitionByRange("year", "month", *sort_by)
        .sortWithinPartitions("year", "month", *sort_by)
        .write.mode(mode)
        .partitionBy("year", "month")
        .parquet(path)
    )
