"""Tokens of two tokenizers aligned by the bytes they cover.

Where tokens of both end at the same byte, they cut the text into groups; all
tokens of a group are linked. What a stretch of bytes knows about its groups is
a fragment: an open prefix up to the first common end, closed groups, and an
open suffix behind the last one. Neighbouring fragments compose into one, and
it does not matter in which order. A very long text is therefore cut into byte
ranges, which tasks align on their own, and a tree of compositions puts it
together again.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import blocks, written
from .pieces import piece_bytes, word_pieces
from .words import after_unmarked, after_visible, marked_words, repeated

BLOCK = 1 << 20  # bytes of text aligned at once
PART_BYTES = 1 << 18  # longer texts are cut into ranges of about this size
FAN, ROUNDS = 32, 3  # fragments composed at once, and rounds of it; together enough for the longest text a row can hold
FREQUENT = 1 << 17  # pairs whose counts every task gets; rarer ones meet theirs in a join
BITS = 20  # of a token id in a pair
FRAGMENT = "struct<a:array<int>,b:array<int>,a_sizes:array<int>,b_sizes:array<int>>"
RESULT = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,pairs:array<bigint>,times:array<int>>"


class Fragments(NamedTuple):
    """Token ids of some texts, how many of them lie between two common ends, and how many ids and sizes each text has.

    The first size of a text counts its open prefix, the last one its open
    suffix; a text without a common end has one size for both.
    """

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    texts_a: np.ndarray
    texts_b: np.ndarray
    texts_sizes: np.ndarray


def sizes_between(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The common ends of two token sequences over one stretch of bytes, and how many tokens of each end up to each and behind the last."""
    common = a_ends[np.isin(a_ends, b_ends, assume_unique=True)]
    a, b = (np.diff(np.concatenate([[0], np.searchsorted(ends, common, side="right"), [len(ends)]])) for ends in (a_ends, b_ends))
    return common, a, b


def composed(left: Column, right: Column) -> Column:
    """The fragment of two neighbouring stretches: the left one's open suffix and the right one's open prefix become one group."""

    def joined(name: str) -> Column:
        one, two = left[name], right[name]
        between = F.array(F.element_at(one, -1) + F.element_at(two, 1))
        return F.concat(F.slice(one, 1, F.size(one) - 1), between, F.slice(two, 2, F.size(two))).alias(name)

    return F.struct(F.concat(left["a"], right["a"]).alias("a"), F.concat(left["b"], right["b"]).alias("b"), joined("a_sizes"), joined("b_sizes"))


class Aligner:
    """Aligns texts by the byte-level tokenizer and the piece model of two files' contents."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        self.pieces = pieces
        self.tokens = tokenizers.Tokenizer.from_str(byte_level.decode())
        self.tokens.encode_special_tokens = True
        table = self.tokens.get_vocab()
        letters = {letter: bytes([byte]) for byte, letter in byte_letters().items()}
        special = {t["content"] for t in json.loads(byte_level)["added_tokens"]}
        entries = {i: token.encode() if token in special else b"".join(map(letters.__getitem__, token)) for token, i in table.items()}
        self.a_bytes = pa.array([entries.get(i, b"") for i in range(max(entries) + 1)], pa.large_binary())
        self.b_bytes = piece_bytes(pieces)

    def _word_tokens(self, words: pa.Array, ids: list, entries: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, their byte lengths and number per word, and which words their bytes give back."""
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for own in ids for i in own), np.int64, int(counts.sum()))
        found = entries.take(pa.array(flat))
        lengths = pc.binary_length(found).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        data = pa.concat_arrays([found, pa.array([b""], pa.large_binary())]).buffers()[2]
        back = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), data])
        return flat, lengths, counts, pc.equal(back, words.cast(pa.large_binary())).to_numpy(zero_copy_only=False)

    def fragments(self, texts: pa.Array, prefix: bool) -> Fragments:
        """The fragments of ``texts``; one that either tokenizer does not give back byte by byte has no tokens.

        Neither tokenizer has a token across the places where the texts are
        cut into marked words, so each distinct word is encoded once.
        """
        table = marked_words(texts, after_visible, after_unmarked, prefix=prefix)
        words = table.words.to_pylist()
        a, a_lengths, a_counts, a_right = self._word_tokens(table.words, [e.ids for e in self.tokens.encode_batch_fast(words, add_special_tokens=False)], self.a_bytes)
        b, b_lengths, b_counts, b_right = self._word_tokens(table.words, word_pieces(self.pieces, words), self.b_bytes)
        right = a_right & b_right
        in_a, in_b = np.repeat(right, a_counts), np.repeat(right, b_counts)
        a, b, a_counts, b_counts = a[in_a], b[in_b], a_counts * right, b_counts * right
        common, a_sizes, b_sizes = sizes_between(np.cumsum(a_lengths[in_a]), np.cumsum(b_lengths[in_b]))
        word_ends = np.cumsum(pc.binary_length(table.words).to_numpy(zero_copy_only=False) * right)
        groups = np.diff(np.concatenate([[0], np.searchsorted(common, word_ends, side="right")]))

        wrong = np.concatenate([[0], np.cumsum(~right[table.places])])[table.begins]
        whole = np.diff(wrong) == 0
        keep = np.repeat(whole, np.diff(table.begins))
        table = table._replace(places=table.places[keep], begins=np.concatenate([[0], np.cumsum(np.diff(table.begins) * whole)]))
        (a, at_a), (b, at_b) = repeated(a, a_counts, table), repeated(b, b_counts, table)
        (a_sizes, at), (b_sizes, _) = repeated(a_sizes[:-1], groups, table), repeated(b_sizes[:-1], groups, table)
        # A marked word ends with a token of both, so the open suffix of each text is empty.
        return Fragments(a, b, np.insert(a_sizes, at[1:], 0), np.insert(b_sizes, at[1:], 0), np.diff(at_a), np.diff(at_b), np.diff(at) + 1)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


@lru_cache(maxsize=1)
def _numbers() -> pa.Array:
    return pa.array([str(i) for i in range(1 << BITS)], pa.large_string())


def _group_digests(f: Fragments, size_ends: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    marked = []
    for ids, sizes, last in ((f.a, f.a_sizes, "|"), (f.b, f.b_sizes, ";")):
        ends = np.zeros(len(ids), np.int8)
        ends[np.cumsum(sizes)[sizes > 0] - 1] = 1
        marks = pa.DictionaryArray.from_arrays(pa.array(ends), pa.array([",", last], pa.large_string())).cast(pa.large_string())
        marked.append(pc.binary_join_element_wise(_numbers().take(pa.array(ids)), marks, pa.scalar("", pa.large_string())))
    # Tokens of the first tokenizer stand before those of the second in each group.
    a_group, b_group = (np.repeat(np.arange(len(sizes)), sizes) for sizes in (f.a_sizes, f.b_sizes))
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    text = pa.concat_arrays(marked).take(pa.array(order))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))])
    ends = ends[np.concatenate([[0], np.cumsum(f.a_sizes + f.b_sizes)])[size_ends]]
    data = memoryview(text.buffers()[2] or b"")
    return [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip([0, *ends], ends)]


def _links(f: Fragments, size_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct id pairs linked in each text, how often, and the text each belongs to."""
    sides = []
    for ids, sizes in ((f.a, f.a_sizes), (f.b, f.b_sizes)):
        distinct, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) << BITS | ids, return_counts=True)
        sides.append((distinct & ((1 << BITS) - 1), times, np.bincount(distinct >> BITS, minlength=len(sizes))))
    (a, a_times, a_counts), (b, b_times, b_counts) = sides
    counts = a_counts * b_counts
    group = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)
    i = (np.cumsum(a_counts) - a_counts)[group] + place // b_counts[group]
    j = (np.cumsum(b_counts) - b_counts)[group] + place % b_counts[group]
    keys = np.searchsorted(size_ends, group, side="right") << 2 * BITS | a[i] << BITS | b[j]
    order = np.argsort(keys)
    keys, times = keys[order], (a_times[i] * b_times[j])[order]
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[heads] & ((1 << 2 * BITS) - 1), np.add.reduceat(times, heads) if len(heads) else times, keys[heads] >> 2 * BITS


def described(f: Fragments) -> pa.Array:
    """One ``RESULT`` per text, all of whose groups are closed."""
    size_ends = np.cumsum(f.texts_sizes)
    pairs, times, owner = _links(f, size_ends)
    texts = len(size_ends)
    filled = np.concatenate([[0], np.cumsum((f.a_sizes > 0) | (f.b_sizes > 0))])[np.concatenate([[0], size_ends])]
    linked = np.concatenate([[0], np.cumsum(f.a_sizes * f.b_sizes)])[np.concatenate([[0], size_ends])]
    offsets = pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32))
    columns = [pa.array(c.astype(np.int64)) for c in (f.texts_a, f.texts_b, np.diff(filled), np.diff(linked))]
    columns += [pa.array(_group_digests(f, size_ends), pa.string()), *[pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (pairs, times.astype(np.int32))]]
    return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def _described_texts(byte_level: bytes, pieces: bytes) -> Column:
    @F.arrow_udf(RESULT)
    def described_texts(texts: pa.Array) -> pa.Array:
        own = aligner(byte_level, pieces)
        return pa.concat_arrays([described(own.fragments(texts[part], True)) for part in blocks(texts, BLOCK) or [slice(0)]])

    return described_texts


def _ranges(part_bytes: int) -> Column:
    @F.arrow_udf("array<string>")
    def ranges(texts: pa.Array) -> pa.Array:
        """A space and each text, cut where no token can cross: before the first such space behind every ``part_bytes``."""
        out = []
        for t in texts:
            data = np.frombuffer(f" {t.as_py()}".encode(), np.uint8)
            cut = np.flatnonzero(data == 0x20)[1:]
            cut = cut[after_visible(data, cut) & after_unmarked(data, cut)]
            chosen = np.searchsorted(cut, np.arange(part_bytes, len(data), part_bytes))
            edges = np.unique([0, *cut[chosen[chosen < len(cut)]], len(data)])
            out.append([data[i:j].tobytes().decode() for i, j in zip(edges[:-1], edges[1:])])
        return pa.array(out, pa.list_(pa.string()))

    return ranges


def _long_texts(docs: DataFrame, byte_level: bytes, pieces: bytes, text: str, part_bytes: int) -> DataFrame:
    """``row``, the other columns, and ``aligned`` of texts aligned range by range in tasks of their own."""

    @F.arrow_udf(FRAGMENT)
    def fragments(texts: pa.Array) -> pa.Array:
        rows = []
        for one in range(len(texts)):
            f = aligner(byte_level, pieces).fragments(texts[one : one + 1], False)
            rows.append(dict(zip(("a", "b", "a_sizes", "b_sizes"), f[:4])))
        return pa.array(rows, pa.struct([(name, pa.list_(pa.int32())) for name in ("a", "b", "a_sizes", "b_sizes")]))

    @F.arrow_udf(RESULT)
    def finished(fragment: pa.Array) -> pa.Array:
        flat = [fragment.field(i).flatten().to_numpy().astype(np.int64) for i in range(4)]
        sizes = [pc.list_value_length(fragment.field(i)).to_numpy().astype(np.int64) for i in range(3)]
        return described(Fragments(*flat, *sizes))

    ranges = F.posexplode(_ranges(part_bytes)("text")).alias("part", "range")
    row = F.struct(*[F.col(c) for c in docs.columns if c != text] or [F.lit(0)]).alias("row")
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), row, F.col(text).alias("text"))
    rows = keyed.select("key", "row", ranges).repartition("key", "part").select("key", "row", "part", fragments("range").alias("fragment")).withColumn("right", F.size("fragment.a") > 0)
    for _ in range(ROUNDS):
        found = F.array_sort(F.collect_list(F.struct("part", "fragment")))
        rows = rows.groupBy("key", F.floor(F.col("part") / FAN).alias("part")).agg(F.first("row").alias("row"), found.alias("found"), F.bool_and("right").alias("right"))
        first = F.element_at("found", 1)["fragment"]
        rows = rows.withColumn("fragment", F.aggregate(F.slice("found", 2, FAN), first, lambda left, right: composed(left, right["fragment"]))).drop("found")
    nothing = F.struct(*[F.array().cast("array<int>").alias(n) for n in ("a", "b")], *[F.array(F.lit(0)).alias(n) for n in ("a_sizes", "b_sizes")])
    return rows.select("row", finished(F.when(F.col("right"), F.col("fragment")).otherwise(nothing)).alias("aligned"))


def aligned_texts(docs: DataFrame, byte_level: bytes, pieces: bytes, text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """``row``, the columns of ``docs`` other than ``text``, and ``aligned`` (``RESULT``), the alignment of a space and the text.

    ``pairs`` are the distinct linked ids, the first tokenizer's shifted by
    ``BITS``, and ``times`` tells how often each is linked. Null and empty
    texts, and those that a tokenizer does not give back byte by byte, have no
    tokens.
    """
    length = F.coalesce(F.octet_length(text), F.lit(0))
    row = F.struct(*[F.col(c) for c in docs.columns if c != text] or [F.lit(0)]).alias("row")
    short = docs.where(length <= part_bytes).select(row, _described_texts(byte_level, pieces)(F.col(text)).alias("aligned"))
    return short.union(_long_texts(docs.where(length > part_bytes), byte_level, pieces, text, part_bytes))


def aligned_documents(docs: DataFrame, byte_level: bytes, pieces: bytes, text: str = "text", part_bytes: int = PART_BYTES, frequent_pairs: int = FREQUENT) -> DataFrame:
    """``row`` and, per text, its tokens, groups and links, and how usual the links are in all of ``docs``.

    The count of an id pair is the number of texts that have it linked.
    ``count_sum`` adds it up over a text's links; ``n_best`` is the number of
    links whose pair has the highest count of all pairs of its first id. Every
    task gets the ``frequent_pairs`` most frequent pairs; the others, of which a text
    has few, meet their counts in a join.
    """
    texts = written(aligned_texts(docs, byte_level, pieces, text, part_bytes).withColumn("key", F.monotonically_increasing_id()), "aligned-texts")
    counts = texts.select(F.explode("aligned.pairs").alias("pair")).groupBy("pair").count()
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", BITS)))
    counts = written(counts.withColumn("best", F.col("count") == most), "pair-counts")
    frequent = counts.orderBy(F.desc("count"), "pair").limit(frequent_pairs).toPandas().sort_values("pair")
    known, known_counts, known_best = (frequent[c].to_numpy() for c in ("pair", "count", "best"))

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint,rare:array<struct<pair:bigint,times:int>>>")
    def usual(pairs: pa.Array, times: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pairs).to_numpy(zero_copy_only=False))])
        pair, n = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
        hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
        sums = [np.concatenate([[0], np.cumsum(np.where(hit, n * value[at], 0) if len(known) else n)]) for value in (known_best, known_counts)]
        rare = pa.StructArray.from_arrays([pa.array(pair[~hit]), pa.array(n[~hit])], ["pair", "times"])
        rare_ends = np.concatenate([[0], np.cumsum(~hit)])[ends]
        columns = [*[pa.array(np.diff(s[ends])) for s in sums], pa.ListArray.from_arrays(pa.array(rare_ends.astype(np.int32)), rare)]
        return pa.StructArray.from_arrays(columns, ["n_best", "count_sum", "rare"])

    plain = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    scored = written(texts.select("key", "row", *[f"aligned.{c}" for c in plain], usual("aligned.pairs", "aligned.times").alias("usual")), "aligned-scores")
    rare = scored.select("key", F.inline("usual.rare")).join(counts, "pair").groupBy("key").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("count") * F.col("times")).alias("more_sum")
    )
    return scored.join(rare, "key", "left").select(
        "row", *plain, *[(F.col(f"usual.{c}") + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_sum"))]
    )
