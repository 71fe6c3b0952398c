"""Shared helpers: reading tables, writing intermediate tables, UTF-8 buffers, connected components."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.session import checkpoint_root

BLOCK_BYTES = 1 << 22  # of text worked on at once; arrays over its bytes take up to a hundred times that


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column already."""
    while name in df.columns:
        name = f"_{name}"
    return name


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    What follows depends on the stored files only, so a lost executor costs a
    re-read instead of a recomputation, and values such as generated row keys
    stay as they were written.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> list[slice]:
    """Consecutive ranges of ``texts`` of about ``size`` bytes each; a longer text has a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array, and where each text begins (one entry more than texts).

    Nulls count as empty texts. No text is copied into a Python object.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of ``edges``.

    Alternates the large-star and small-star steps: each node's larger
    neighbours, then its smaller ones, are linked to the smallest node it
    knows, until only stars are left. Each round is a few joins and partial
    aggregates over the edges; no node's neighbours are gathered in one task.
    Every round is checkpointed, so the plan stays short.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct()
        .checkpoint()
    )
    while True:
        roles = pairs.select(F.inline(F.array(
            F.struct(F.col("u").alias("n"), F.lit(1).alias("below"), F.lit(0).alias("above")),
            F.struct(F.col("v").alias("n"), F.lit(0).alias("below"), F.lit(1).alias("above")),
        ))).groupBy("n").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if roles.where("below > 1 or (below = 1 and above = 1)").isEmpty():
            break
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.inline(F.array(
            F.struct(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v")),
            F.struct(F.col("u"), F.col("m").alias("v")),
        )))
        pairs = small.where("u != v").distinct().checkpoint()
    members = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
