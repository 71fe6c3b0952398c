"""Approximate nearest neighbours by a permutation index.

Every vector is represented by the order of its nearest pivots. Within a
shard of the table each pivot's inverted file lists the vectors near it and
at which place. Vectors whose orders differ little from the query's, by
Spearman's footrule, are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import written
from .similarity import is_usable

PIVOTS = 256, 8_192  # fewest and most
ROWS_PER_PIVOT = 25  # as the table grows, so does the number of pivots, and the inverted files that a query reads stay as long as they are
PREFIX = 64  # nearest pivots a vector is posted under
COMPARED = 512  # vectors of each shard that are compared exactly
SHARD_ROWS, QUERY_ROWS = 8_192, 16_384  # about, in one task's shard and block of queries


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    prefix, out = min(PREFIX, len(pivots)), []
    for at in range(0, len(vectors), 1024):
        near = -(vectors[at : at + 1024] @ pivots.T)
        first = np.sort(np.argpartition(near, prefix - 1, axis=1)[:, :prefix], axis=1)
        out.append(np.take_along_axis(first, np.argsort(np.take_along_axis(near, first, 1), axis=1, kind="stable"), 1))
    return np.concatenate(out)


def _search(pivots: np.ndarray, count: int):
    def nearest(_, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        """The best ``count`` of one shard for each query of one block."""
        out = {"query_id": [], "query_row": [], "vec_id": [], "score": []}
        if len(queries) and len(shard):
            shard = shard.sort_values("id", kind="stable")  # ties then go to the smaller id
            vectors = np.stack(shard["vector"].to_numpy()).astype(np.float64)
            ids, rows = shard["id"].to_numpy(), shard["row"].to_numpy()
            order = _places(vectors, pivots)
            width = order.shape[1]
            # The inverted files: for each pivot the vectors posted there, and how much an equal place is worth.
            by_pivot = np.argsort(order, axis=None, kind="stable")
            posted, worth = by_pivot // width, (width - by_pivot % width).astype(np.int32)
            begins = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
            asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            compared = min(len(ids), max(COMPARED, count + 1))
            for query, places, query_id, query_row in zip(asked, _places(asked, pivots), queries["id"], queries["row"]):
                # All orders have the same length, so the footrule falls as this sum over shared pivots grows.
                sizes = begins[places + 1] - begins[places]
                files = np.arange(sizes.sum()) + np.repeat(begins[places] - np.cumsum(sizes) + sizes, sizes)
                shared = np.bincount(posted[files], np.minimum(worth[files], np.repeat(width - np.arange(width), sizes)), len(ids))
                likely = np.argpartition(np.arange(len(ids)) - shared * len(ids), compared - 1)[:compared]
                likely = likely[rows[likely] != query_row]
                scores = (vectors[likely] * query).sum(1)
                best = np.lexsort((ids[likely], -scores))[:count]
                out["query_id"] += [query_id] * len(best)
                out["query_row"] += [query_row] * len(best)
                out["vec_id"] += ids[likely[best]].tolist()
                out["score"] += scores[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "query_row": "int64", "vec_id": "int64", "score": "float64"})

    return nearest


def nearest_neighbours(vectors: DataFrame, queries, count: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (inner product) of each query's nearest ``count``.

    ``queries`` is a condition that picks the rows to search for; every other
    row is a candidate, ties go to the smaller id. Rows without an id and
    null, zero or non-finite vectors take no part, and all vectors must have
    the most common length to be compared. Each block of queries visits every
    shard, and both are bounded, so no task's share grows with the table.
    """
    rows = vectors.where(is_usable(F.col(vector)) & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asked"))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "indexed-vectors")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (common["size"], common["count"]) if common else (0, 0)
    rows = rows.where(F.size("vector") == size)
    shards = max(1, -(-total // SHARD_ROWS))
    blocks = max(1, -(-rows.where("asked").count() // QUERY_ROWS))
    pivots = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(min(max(PIVOTS[0], total // ROWS_PER_PIVOT), PIVOTS[1])).toPandas()["vector"]
    pivots = np.stack(pivots.to_numpy()).astype(np.float64) if len(pivots) else np.zeros((0, 0))
    pivots = pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300)

    def dealt(part: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        # Both sides come from one table; only columns named anew are told apart when Spark drops unused ones.
        return part.select(*[F.col(c).alias(c) for c in ("id", "row", "vector")], F.pmod(F.xxhash64("row"), F.lit(own_parts)).cast("int").alias(own), every.alias(other))

    asked = dealt(rows.where("asked"), "block", blocks, "shard", shards).groupBy("shard", "block")
    index = dealt(rows, "shard", shards, "block", blocks).groupBy("shard", "block")
    found = asked.cogroup(index).applyInPandas(_search(pivots, count), "query_id long, query_row long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
