"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one group are sorted by the cells of a grid over their leading
principal dimensions, whose cells are as wide as the largest distance of two
similar unit vectors. Cut into intervals, the sequence is joined with itself
from long intervals to short ones; two intervals whose boxes lie further
apart than that distance are left out with all they contain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import connected_components, written

AXES = 4  # leading principal dimensions of the grid
SAMPLE = 4_096  # vectors the dimensions are found from; they affect speed only
INTERVAL = 1_024  # vectors in the shortest intervals
FAN_OUT = 8  # shorter intervals in a longer one


def is_usable(vector: Column) -> Column:
    """Neither null nor zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Double-precision unit vectors; scaling by the largest component first avoids overflow."""
    rows = np.stack(list(vectors)).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Orthonormal leading dimensions for each vector length, from a bounded sample."""
    sample = vectors.orderBy("digest").limit(SAMPLE).select("vector").toPandas()["vector"]
    axes = {}
    for size in {len(v) for v in sample}:
        rows = unit_rows([v for v in sample if len(v) == size])
        axes[size] = np.linalg.eigh(np.cov(rows.T, bias=True).reshape(size, size))[1][:, ::-1][:, :AXES]
    return axes


def _with_cells(axes: dict[int, np.ndarray], width: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, places = batch.column("vector").to_pylist(), np.zeros((batch.num_rows, AXES))
            for i, vector in enumerate(vectors):
                if len(vector) in axes:
                    axis = axes[len(vector)]
                    places[i, : axis.shape[1]] = unit_rows([np.array(vector)])[0] @ axis
            cells = np.floor(places / width).astype(np.int32)
            arrays = [batch.column("node"), batch.column("kind"), pa.array(list(cells), pa.list_(pa.int32())), pa.array(list(places), pa.list_(pa.float64())), batch.column("vector")]
            yield pa.RecordBatch.from_arrays(arrays, ["node", "kind", "cell", "place", "vector"])

    return place


def _near(prefix: str, other: str, width: float) -> Column:
    """Whether two boxes are at most ``width`` apart."""
    gaps = [F.greatest(F.lit(0.0), F.col(f"{prefix}lo{i}") - F.col(f"{other}hi{i}"), F.col(f"{other}lo{i}") - F.col(f"{prefix}hi{i}")) for i in range(AXES)]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= width * width


def interval_pairs(boxes: DataFrame, width: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of intervals of one ``kind`` that may hold similar vectors.

    ``boxes`` has one row an interval: kind, its number ``at`` in the order,
    and its bounds. Starts from the whole sequence and descends level by level.
    """
    top = boxes.agg(F.max("at")).first()[0] or 0
    levels = math.ceil(math.log(top + 1, FAN_OUT)) if top else 0
    bounds = [f(F.col(c)).alias(c) for i in range(AXES) for f, c in ((F.min, f"lo{i}"), (F.max, f"hi{i}"))]
    pairs = boxes.select("kind").distinct().select("kind", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in range(levels - 1, -1, -1):
        here = boxes.groupBy("kind", F.floor(F.col("at") / FAN_OUT**level).alias("at")).agg(*bounds)
        side = {s: here.select("kind", F.floor(F.col("at") / FAN_OUT).alias(s), F.col("at").alias(f"{s}_"), *[F.col(c).alias(f"{s}{c}") for c in here.columns[2:]]) for s in "ab"}
        pairs = pairs.join(side["a"], ["kind", "a"]).join(side["b"], ["kind", "b"]).where((F.col("a_") <= F.col("b_")) & _near("a", "b", width))
        pairs = pairs.select("kind", F.col("a_").alias("a"), F.col("b_").alias("b"))
    return pairs


def _pair_links(threshold: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links each vector has in this pair of intervals, and one link that joins it to its part."""
        first, second = rows[rows["at"] == rows["a"]], rows[rows["at"] == rows["b"]]
        x, y = unit_rows(first["vector"]), unit_rows(second["vector"])
        same = rows["a"].iloc[0] == rows["b"].iloc[0]
        close = x @ y.T >= threshold
        if same:
            np.fill_diagonal(close, False)
        a, b = first["node"].to_numpy(), second["node"].to_numpy()
        counts = [(a, close @ second["copies"].to_numpy())]
        if not same:
            counts.append((b, first["copies"].to_numpy() @ close))
        nodes, linked = (np.concatenate(part) for part in zip(*counts))
        left, right = a.copy(), b.copy()
        big = np.iinfo(np.int64).max
        while close.any():
            new_left = np.minimum(left, np.where(close, right, big).min(1))
            new_right = np.minimum(right, np.where(close, new_left[:, None], big).min(0))
            if same:
                new_left = new_right = np.minimum(new_left, new_right)
            if (new_left == left).all() and (new_right == right).all():
                break
            left, right = new_left, new_right
        parts = left if same else np.concatenate([left, right])
        out = pd.DataFrame({"node": nodes, "links": linked.astype(np.int64), "part": parts})
        return out[out["links"] > 0]

    return links


def similar_vectors(vectors: DataFrame, threshold: float, id_column: str = "vec_id", vector: str = "embedding", kind: str = "label") -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Rows link if their ``kind`` is equal and not null, their vectors have the
    same length and their cosine is at least ``threshold`` (above 0).
    ``component_id`` is the smallest id reachable by links. Null, zero and
    non-finite vectors link with nothing and are kept. Equal vectors are
    compared once and stand for all their rows. Null ids never name a
    component unless all its ids are null.
    """
    width = math.sqrt(2 - 2 * threshold) * (1 + 1e-9) + 1e-12
    usable = is_usable(F.col(vector)) & F.col(kind).isNotNull()
    # An unusable vector has no digest and so meets nothing below.
    rows = written(
        vectors.select(
            F.col(id_column).alias("id"), F.col(kind).alias("_kind"), F.when(usable, F.col(vector)).alias("vector"),
            F.when(usable, F.md5(F.concat_ws(",", F.lit(""), F.col(kind).cast("string"), F.col(vector).cast("string")))).alias("digest"),
        ),
        "vectors",
    )
    distinct = rows.where("digest is not null").groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("vector").alias("vector"), F.first("_kind").cast("string").alias("label")
    )
    distinct = written(distinct.select(F.monotonically_increasing_id().alias("node"), F.concat_ws(":", F.size("vector"), "label").alias("kind"), "*"), "distinct-vectors")
    placed = distinct.mapInArrow(_with_cells(_axes(distinct), width), distinct.select("node", "kind", F.array(F.lit(0)).alias("cell"), F.array(F.lit(0.0)).alias("place"), "vector").schema)
    ordered = placed.repartitionByRange("kind", "cell", "place", "node").sortWithinPartitions("kind", "cell", "place", "node")
    ordered = written(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-vectors")
    # Positions in the order: within its partition a vector's place is in the row number's lower bits.
    ordered = ordered.withColumn("block", F.floor(F.col("row") / INTERVAL))
    bounds = [f(F.col("place")[i]).alias(f"{c}{i}") for i in range(AXES) for f, c in ((F.min, "lo"), (F.max, "hi"))]
    boxes = ordered.groupBy("kind", "block").agg(*bounds).withColumn("at", F.row_number().over(Window.partitionBy("kind").orderBy("block")).cast("long") - 1)
    boxes = written(boxes, "intervals")
    pairs = interval_pairs(boxes, width)
    meets = pairs.select("kind", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("at"))
    members = ordered.join(boxes.select("kind", "block", "at"), ["kind", "block"]).join(distinct.select("node", "copies"), "node")
    met = members.select("kind", "at", "node", "copies", "vector").join(meets, ["kind", "at"])
    found = written(met.groupBy("kind", "a", "b").applyInPandas(_pair_links(threshold), "node long, links long, part long"), "links")

    parts = connected_components(found, "node", "part")
    counted = distinct.select("node", "digest", "copies", "first_id").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(parts, "node", "left")
    counted = counted.select("digest", "first_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    smallest = counted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = counted.join(smallest, "component").select("digest", "n_links", "component_id")
    joined = rows.select("id", "digest").join(known, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return joined.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
