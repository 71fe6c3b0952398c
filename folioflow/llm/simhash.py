"""Near-duplicate texts by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits; two texts are near copies if theirs differ in at
most three. Cut in two halves, one half of such a pair differs by at most one
bit. Each half is therefore indexed under its 32 variants with one bit masked
out; fingerprints that share a variant are compared, the rest never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import connected_components, free_name, written

SHINGLE_WORDS = 3
MAX_BITS = 3  # two segments, one of which then differs by at most one bit
SEED = 42
SPLIT = 4096  # a variant shared by more fingerprints is compared in blocks of about this many
_CHUNK = 1 << 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: per bit, whether over half of the shingles' hashes have it set."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, and only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    first, last = starts[: len(words) - span].tolist(), ends[span:].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(first), _CHUNK):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(first[at : at + _CHUNK], last[at : at + _CHUNK])])
        for i, place in enumerate(np.frombuffer(hashes, np.uint8).reshape(-1, 8).T):
            ones[8 * i : 8 * i + 8] += np.bincount(place, minlength=256) @ _BITS
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big", signed=True)


def fingerprint_column(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(F.col(text))


def _variants(print_: Column) -> Column:
    """The 64 signatures of a fingerprint: half, masked bit and the half's other bits in one integer."""
    out = []
    for half in (0, 1):
        bits = F.shiftrightunsigned(print_, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        for bit in range(32):
            masked = bits.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit)))
            out.append(masked + F.lit((32 * half + bit) << 32))
    return F.array(*out)


def _block_links(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of one bucket as all pairs within ``MAX_BITS`` would, at most one each."""
    root = np.arange(len(prints))
    for own in prints:
        near = np.unique(root[np.bitwise_count(own ^ prints) <= MAX_BITS])
        if len(near) > 1:
            root[np.isin(root, near[1:])] = near[0]
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return moved, root[moved]


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal signatures of a sorted partition; a run may span batches."""
    keys, prints = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        begins, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        pairs = np.flatnonzero(ends - begins == 2)
        x, y = prints[begins[pairs]], prints[begins[pairs] + 1]
        near = np.bitwise_count(x ^ y) <= MAX_BITS
        a.append(x[near]), b.append(y[near])
        for i in np.flatnonzero(ends - begins > 2):
            own = np.unique(prints[begins[i] : ends[i]])
            u, v = _block_links(own)
            a.append(own[u]), b.append(own[v])
        found = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], 1), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    for batch in batches:
        new = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1)
        keys = np.concatenate([keys, new])
        prints = np.concatenate([prints, batch.column(2).to_numpy().view(np.uint64)])
        other = np.flatnonzero(np.any(keys != keys[-1:], axis=1))
        if len(other):  # all but the last run, which the next batch may carry on
            whole = other[-1] + 1
            yield links(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield links(keys, prints)


def fingerprint_links(prints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Columns ``a`` and ``b``: links that connect the distinct values of ``column`` as all near pairs would.

    A signature shared by many fingerprints is split: each of its
    fingerprints goes to every pair of blocks its own block belongs to, so
    each pair of fingerprints still meets once and no task gets them all.
    """
    keyed = prints.select(F.col(column).alias("print"), F.explode(_variants(F.col(column))).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > SPLIT).select("key", F.ceil(F.col("count") / SPLIT).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), "blocks")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = keyed.join(crowded, "key", "left").select("key", "print", own.alias("own"), other.alias("other"), "blocks")
    pair = F.when(F.col("blocks").isNull(), F.lit(0).cast("long")).otherwise(F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
    sorted_ = dealt.select("key", pair.alias("pair"), "print").repartition("key", "pair").sortWithinPartitions("key", "pair")
    return sorted_.mapInArrow(_bucket_links, "a long, b long")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long), ``group`` (long) and ``component_id``.

    ``group`` names the rows linked directly or through others;
    ``component_id`` is the smallest id among them, null only if none has an
    id. Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are kept. Other columns of ``docs`` are not read.
    """
    prints = written(docs.select(F.col(id_column).alias("_id"), fingerprint_column(text, shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct), "a", "b")
    named = written(
        distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")),
        "fingerprint-groups",
    )
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.select("fingerprint", "group").join(smallest, "group")
    return prints.join(named, "fingerprint").select(F.col("_id").alias(id_column), "fingerprint", "group", "component_id")


def one_per_group(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``docs`` with exactly one row of each group of near copies: the one with the smallest ``order``, nulls last.

    All columns stay as they are. Rows are told apart by ``order`` and a hash
    of their text; of rows equal in both, one stays. Only the columns of the
    rows that stay are gathered by these keys.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.struct(F.col(order).isNull().alias("missing"), F.col(order).alias("first"), F.xxhash64(text).alias("text")))
    first = near_copies(keyed, key, text).groupBy("group").agg(F.min(key).alias(key)).select(key)
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
