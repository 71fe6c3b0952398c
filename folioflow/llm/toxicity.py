"""Toxicity scores from class-conditional Kneser-Ney models of words.

Two unigram models, one of toxic and one of ordinary texts, give every word a
likelihood. Scripts written without spaces have overlapping character n-grams
in place of words. As in Kneser-Ney smoothing, a word counts once for each
distinct pair of neighbours it is seen between, so thousands of copies of one
text weigh no more than the text itself. Distinct neighbours are counted by a
small sketch per word (HyperLogLog). Sketches merge, so the table grows with
the words and not with their neighbours. From each class count the model takes
off what the counts of all texts, labelled or not, already predict, with a
margin for chance, and interpolates with that shared distribution:

    P_class(w) = max(count_class(w) - discount_class(w), 0) / N_class + backoff * P_shared(w)

A word that is rare, or no more common in a class than elsewhere, backs off to
the shared counts in both models and its log-ratio is exactly zero. A text's
evidence is the sum of its words' log-ratios divided by their number.
"""

from __future__ import annotations

import functools
import math
import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import blocks, free_name, text_buffer, written

# The discount: this many times the expected count, deviations and counts.
EXPECTED, DEVIATIONS, COUNTS = 2.0, 3.0, 1.0
BACKOFF = 0.5
REGISTERS, RANKS = 64, 20  # of a word's sketch, which is then off by an eighth or so; up to some 60 million neighbours
WORD_BITS = (1 << 48) - REGISTERS  # of a word's hash that tell it from others; fewer bits make the tables smaller
BLOCK = 1 << 20  # bytes of text counted or scored at once
MODEL_WORDS = 1 << 20  # that every task gets a copy of; a larger model's rarer words meet the texts in a join

# What _lengths() says of characters that are not a part of n-grams.
SEPARATOR, SPACED = 0, 255
# Scripts without spaces between words, with the length of their n-grams: Chinese and Japanese, then Thai, Lao, Burmese, Khmer and Tai.
UNSPACED = [
    (2, [(0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF)]),
    (4, [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF)]),
]
_BASE = 0x9E3779B97F4A7C17  # of the polynomial over a word's characters, modulo 2**64


class ToxicityModel(NamedTuple):
    """Hashes of the words whose class likelihoods differ, their log-ratios, and the logistic curve over evidence per word.

    Of more than ``MODEL_WORDS`` such words, ``words`` has only the most
    widespread ones, and ``table`` has all with their ``ratio``.
    """

    words: np.ndarray
    log_ratios: np.ndarray
    middle: float
    slope: float
    table: DataFrame | None = None


@functools.cache
def _lengths() -> np.ndarray:
    """For every character: SEPARATOR, SPACED, or the length of the n-grams it begins; emoji and other symbols stand alone."""
    kinds = [unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1)]
    lengths = np.array([SPACED if k[0] in "LMN" else 1 if k == "So" else SEPARATOR for k in kinds], np.uint8)
    for length, ranges in UNSPACED:
        for first, last in ranges:
            part = lengths[first : last + 1]
            part[part == SPACED] = length
    lengths[0xFE00:0xFE10] = SEPARATOR  # variation selectors
    return lengths


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every whole word or n-gram of ``texts``, and where each text's begin."""
    texts = pc.utf8_lower(texts.fill_null(""))
    chars = np.frombuffer(text_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    if not len(chars):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    lengths = _lengths()[chars]
    changes = np.concatenate([[True], lengths[1:] != lengths[:-1]])
    changes[offsets[offsets < len(chars)]] = True
    runs = np.append(np.flatnonzero(changes), len(chars))
    starts = np.flatnonzero((lengths != SEPARATOR) & (changes | (lengths != SPACED)))
    run_ends = runs[np.searchsorted(runs, starts, side="right")]
    ends = np.where(lengths[starts] == SPACED, run_ends, starts + lengths[starts])
    whole = (ends <= run_ends) | changes[starts]  # a run shorter than its n-grams is one itself
    starts, ends = starts[whole], np.minimum(ends, run_ends)[whole]

    # Differences of running sums of the polynomial, shifted back to the word's beginning.
    powers = np.cumprod(np.full(len(chars), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chars * powers)])
    back = np.cumprod(np.full(len(chars), pow(_BASE, -1, 1 << 64), np.uint64))
    return _mixed((sums[ends] - sums[starts]) * back[starts]).view(np.int64), np.searchsorted(starts, offsets)


def _registers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word and register hit, the ranks its neighbours' hashes reached, one bit each and ``RANKS`` per class.

    The last bits of the word's hash give way to the register's number.
    """
    for batch in (whole[part] for whole in batches for part in blocks(whole.column(0), BLOCK)):
        words, begins = words_of(batch.column(0))
        classes = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(begins))
        edge = np.zeros(len(words) + 1, bool)
        edge[begins] = True
        left = np.where(edge[:-1], 0, np.roll(words, 1)).view(np.uint64)
        right = np.where(edge[1:], 0, np.roll(words, -1)).view(np.uint64)
        context = _mixed(left * np.uint64(3) + _mixed(right))
        low = (context >> np.uint64(32)).astype(np.int64) | 1 << RANKS - 1
        rank = np.log2(low & -low).astype(np.int64)  # zeros at the end
        bits = 1 << rank
        bits |= np.where(classes > 0, bits << RANKS * classes, 0)
        keys = words & WORD_BITS | (context & np.uint64(REGISTERS - 1)).view(np.int64)
        order = np.argsort(keys)
        keys = keys[order]
        heads = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
        ranks = np.bitwise_or.reduceat(bits[order], heads) if len(heads) else bits
        yield pa.RecordBatch.from_arrays([pa.array(keys[heads]), pa.array(ranks)], ["register", "ranks"])


def _distinct(of_class: int) -> Column:
    """Estimated number of distinct neighbours from a word's registers: by the empty ones while there are many, else by their ranks."""
    ranks = F.shiftright("ranks", RANKS * of_class).bitwiseAND((1 << RANKS) - 1)
    hit = ranks > 0
    highest = F.floor(F.log2(F.when(hit, ranks))) + 1
    empty = F.lit(REGISTERS) - F.count_if(hit)
    raw = 0.709 * REGISTERS**2 / (empty + F.coalesce(F.sum(F.pow(F.lit(2.0), -highest)), F.lit(0.0)))
    return F.when((raw <= 2.5 * REGISTERS) & (empty > 0), REGISTERS * F.log(REGISTERS / empty)).otherwise(raw)


def _found_in(words: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``found`` stands in the sorted ``words``, and whether it does."""
    if not len(words):
        return np.zeros(len(found), np.int64), np.zeros(len(found), bool)
    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
    return at, words[at] == found


def _evidence_udf(words: np.ndarray, log_ratios: np.ndarray):
    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for part in blocks(texts, BLOCK):
            found, begins = words_of(texts[part])
            found &= WORD_BITS
            value = np.zeros(len(found) + 1)
            at, known = _found_in(words, found)
            value[1:][known] = log_ratios[at[known]]
            value = np.cumsum(value)
            out[part] = (value[begins[1:]] - value[begins[:-1]]) / np.maximum(np.diff(begins), 1)
        return pa.array(out)

    return evidence


def _other_words(words: np.ndarray):
    """For every text and each of its distinct words outside ``words``: the text's digest, the word and its share of the text's words."""

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[part] for whole in batches for part in blocks(whole.column(0), BLOCK)):
            found, begins = words_of(batch.column(0))
            found &= WORD_BITS
            sizes = np.diff(begins)
            other = ~_found_in(words, found)[1]
            row, found = np.repeat(np.arange(len(sizes)), sizes)[other], found[other]
            order = np.lexsort((found, row))
            row, found = row[order], found[order]
            heads = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(found, prepend=0) != 0))
            row, times = row[heads], np.diff(np.append(heads, len(found)))
            yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(row)), pa.array(found[heads]), pa.array(times / sizes[row])], ["digest", "word", "share"])

    return others


def _with_evidence(docs: DataFrame, text: str, name: str, words: np.ndarray, log_ratios: np.ndarray, table: DataFrame | None) -> DataFrame:
    """``docs`` with the evidence per word of ``text`` in column ``name``, from all words of the model.

    Words that not every task knows are joined with ``table``, once for each
    distinct text; their part of the evidence finds its rows by the text's digest.
    """
    own = _evidence_udf(words, log_ratios)(F.col(text))
    if table is None:
        return docs.withColumn(name, own)
    digest, rest = free_name(docs, "digest"), free_name(docs, "rest")
    md5 = F.unhex(F.md5(F.col(text).cast("binary")))
    others = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), md5.alias("digest"))
    others = others.mapInArrow(_other_words(words), "digest binary, word long, share double").distinct()
    sums = others.join(table, "word").groupBy(F.col("digest").alias(digest)).agg(F.sum(F.col("share") * F.col("ratio")).alias(rest))
    met = docs.withColumn(digest, md5).join(sums, digest, "left")
    return met.withColumn(name, own + F.coalesce(F.col(rest), F.lit(0.0))).drop(digest, rest)


def train(documents: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit both models and the logistic curve on every row of ``documents``.

    ``label`` is 1 for toxic and 0 for ordinary texts; rows with another or no
    label add to the shared counts only, and null texts are empty. Each task
    reduces its texts to the words' sketches before anything is shuffled. The
    model keeps every word with a log-ratio other than zero, in practice the
    few that mark toxic texts. Without rows of both classes no word counts and
    every text scores below one half.
    """
    marked = F.when(F.col(label) == 1, 2).when(F.col(label) == 0, 1).otherwise(0)
    rows = documents.select(F.col(text).alias("text"), marked.cast("int").alias("classes"))
    registers = rows.mapInArrow(_registers, "register long, ranks long").groupBy("register").agg(F.bit_or("ranks").alias("ranks"))
    word = F.col("register").bitwiseAND(F.lit(-REGISTERS).cast("long")).alias("word")
    counts = registers.groupBy(word).agg(_distinct(0).alias("all"), _distinct(1).alias("ordinary"), _distinct(2).alias("toxic"))
    counts = written(counts, "word-counts")
    n_toxic, n_ordinary, n_all = counts.agg(F.sum("toxic"), F.sum("ordinary"), F.sum("all")).first()
    if not n_toxic or not n_ordinary:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.01, 400.0)
    shared = F.col("all") / n_all

    def likelihood(count: Column, total: float) -> Column:
        expected = shared * total
        discount = EXPECTED * expected + DEVIATIONS * F.sqrt(expected) + COUNTS
        return F.greatest(count - discount, F.lit(0.0)) / total + BACKOFF * shared

    ratio = F.log(likelihood(F.col("toxic"), n_toxic) / likelihood(F.col("ordinary"), n_ordinary))
    ratios = counts.select("word", ratio.alias("ratio"), "all")
    marking = ratios.where("ratio != 0").select("word", "ratio")
    table = marking if marking.count() > MODEL_WORDS else None
    # A frequent word without a log-ratio is kept too if there is a join, which it would only burden.
    kept = (marking if table is None else ratios.orderBy(F.desc("all"), "word").limit(MODEL_WORDS)).toPandas().sort_values("word")
    words, log_ratios = kept["word"].to_numpy(np.int64), kept["ratio"].to_numpy(float)

    # The curve's middle lies halfway between the least toxic texts and the most toxic ordinary ones.
    evidence = _with_evidence(rows.where("classes > 0"), "text", "evidence", words, log_ratios, table)
    low, high = evidence.agg(
        F.percentile_approx(F.when(F.col("classes") == 2, F.col("evidence")), 0.01, 10_000),
        F.percentile_approx(F.when(F.col("classes") == 1, F.col("evidence")), 0.99, 10_000),
    ).first()
    return ToxicityModel(words, log_ratios, max((low + high) / 2, 0.001), 8 / max(abs(low - high), 0.002), table)


def _score(model: ToxicityModel, evidence: Column) -> Column:
    limit = 700 / model.slope if math.isfinite(model.slope) else 1.0
    bounded = F.greatest(F.least(evidence - model.middle, F.lit(limit)), F.lit(-limit))
    return 1 / (1 + F.exp(-model.slope * bounded))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The score of ``text``, 0 to 1; 0.5 and more means toxic. Null and empty texts score as texts without evidence.

    Only for a model that every task can hold; :func:`with_toxicity_score` takes any.
    """
    if model.table is not None:
        raise ValueError("a model of so many words needs with_toxicity_score")
    return _score(model, _evidence_udf(model.words, model.log_ratios)(F.col(text)))


def with_toxicity_score(docs: DataFrame, model: ToxicityModel, name: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with the score of ``text`` in column ``name``, for a model of any size."""
    evidence = free_name(docs, "evidence")
    found = _with_evidence(docs, text, evidence, model.words, model.log_ratios, model.table)
    return found.withColumn(name, _score(model, F.col(evidence))).drop(evidence)
