"""Shards by a hierarchical weighted hash tree: region, rack and shard.

At each level every child draws a number from the hash of the key and the
child's name, scaled by the child's weight, and the lowest draw wins. A
child's chance is its share of the weight. When one subtree's weight changes,
only its own draws change, so keys move into it or out of it and nowhere else.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import written

Tree = Mapping[str, "Tree | int"]  # names to subtrees; a leaf is the number of a shard

RACKS, SHARDS = 2, 2  # racks in a full region, shards in a full rack


def shard_tree(count: int, added: int = 0) -> dict:
    """``count`` shards in full regions and racks; each of ``added`` more is a region of its own.

    A region of its own takes its fair share from everywhere and changes no
    draw between the others, so growing never moves a key between old shards.
    """
    tree: dict = {}
    for shard in range(count):
        region, rack = shard // (RACKS * SHARDS), shard // SHARDS % RACKS
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[f"shard{shard}"] = shard
    for shard in range(count, count + added):
        tree[f"added{shard}"] = {"rack0": {f"shard{shard}": shard}}
    return tree


def _weight(tree: Tree | int, weights: Mapping[int, float]) -> float:
    return weights.get(tree, 1.0) if isinstance(tree, int) else sum(_weight(t, weights) for t in tree.values())


def shard_of(key: Column, tree: Tree | int, weights: Mapping[int, float] | None = None, path: str = "") -> Column:
    """The shard of ``key``; ``weights`` are 1 for shards it does not name. All null keys share one shard."""
    weights = weights or {}
    if isinstance(tree, int):
        return F.lit(tree)
    children = [(f"{path}/{name}", child, _weight(child, weights)) for name, child in tree.items()]
    children = [c for c in children if c[2] > 0]
    if len(children) == 1:
        return shard_of(key, children[0][1], weights, children[0][0])

    def draw(name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / float(1 << 53)
        return -F.log(uniform) / weight

    winner = F.array_min(F.array(*[F.struct(draw(name, w).alias("draw"), F.lit(i).alias("child")) for i, (name, _, w) in enumerate(children)]))["child"]
    out = F.lit(None).cast("int")
    for i, (name, child, _) in reversed(list(enumerate(children))):
        out = F.when(winner == i, shard_of(key, child, weights, name)).otherwise(out)
    return out


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """``rows`` with ``slot``: the position within the shard, from 0 without gaps.

    Rows are numbered within each input partition and shard, and start where
    the earlier partitions' rows of that shard end. No task sees a whole
    shard, however large it is.
    """
    placed = written(rows.withColumn("_part", F.spark_partition_id()), "placed-rows")
    sizes = placed.groupBy(shard, "_part").count()
    before = F.sum("count").over(Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(F.col(shard).alias("_shard"), F.col("_part").alias("_of"), F.coalesce(before, F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*[c for c in rows.columns if c != shard][:1]))
    joined = placed.withColumn("_own", own).join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_of")))
    return joined.select(*rows.columns, (F.col("_start") + F.col("_own") - 1).alias("slot"))
