"""Text quality by supervised subword embeddings.

Every word and every character 3- to 5-gram is hashed to a bucket with a
learned vector. A text's vector is the mean of its buckets' vectors, and a
softmax layer over it gives the class. After training, vector and output
layer multiply to one number a bucket, so scoring a text is one mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import blocks, text_buffer

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
GRAMS = (3, 4, 5)
SIZE = 8  # of a vector
MAX_TRAINING_ROWS = 6_000  # the labelled sample, chosen by the hash of the text
EPOCHS, BATCH, RATE = 60, 128, 0.05
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


class QualityModel(NamedTuple):
    weights: np.ndarray  # the log-odds of class 1 that each bucket adds
    bias: float


def _hash(keys: np.ndarray, salt: int) -> np.ndarray:
    mixed = (keys + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words and for each length of n-grams: the buckets found and where each text's buckets begin.

    N-grams do not cross from one text into the next.
    """
    data, offsets = text_buffer(texts)
    wide = data.astype(np.uint64)
    gram = wide
    for n in range(2, max(GRAMS) + 1):
        if len(gram) < 2:
            gram = gram[:0]
        else:
            gram = (gram[:-1] << np.uint64(8)) | wide[n - 1 :]
        if n in GRAMS:
            begins = np.minimum(offsets[:-1], len(gram))
            ends = np.clip(offsets[1:] - n + 1, begins, len(gram))
            inside = np.zeros(len(gram) + 1, np.int64)
            np.add.at(inside, begins, 1)
            np.add.at(inside, ends, -1)
            kept = np.cumsum(inside[:-1]) > 0
            yield _hash(gram[kept], n), np.concatenate([[0], np.cumsum(ends - begins)])
    # Words: sums of byte values times powers of an odd number, from differences of one running sum.
    inside = ~_SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = inside[starts] if len(data) else np.zeros(0, bool)
    starts, ends = starts[real], ends[real]
    place = (np.arange(len(data)) - np.repeat(cuts[:-1], np.diff(cuts))).astype(np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((wide + np.uint64(1)) * _hash_place(place))])
    yield _hash(sums[ends] - sums[starts], 1), np.searchsorted(starts, offsets)


def _hash_place(place: np.ndarray) -> np.ndarray:
    mixed = (place + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets and how often it has them, with its label."""
    for batch in (whole[part] for whole in batches for part in blocks(whole.column(0))):
        parts = list(features(batch.column(0)))
        buckets, counts = [], []
        for i in range(batch.num_rows):
            own = np.bincount(np.concatenate([found[begins[i] : begins[i + 1]] for found, begins in parts]), minlength=BUCKETS)
            at = np.flatnonzero(own)
            buckets.append(at.astype(np.int32)), counts.append(own[at].astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))], ["label", "buckets", "counts"]
        )


def _descend(table: pa.Table) -> pa.Table:
    """Stochastic gradient descent over the labelled sample; the same rows give the same model."""
    label, columns = table.column("label").to_numpy(), [table.column(c).combine_chunks() for c in ("buckets", "counts")]
    cuts = columns[0].offsets.to_numpy()
    buckets, counts = (c.values.to_numpy() for c in columns)
    sums = np.concatenate([[0], np.cumsum((buckets + 1.0) ** 2 * counts)])
    order = np.lexsort((sums[cuts[1:]] - sums[cuts[:-1]], label))  # however the rows were dealt out
    label, cuts = label[order], np.stack([cuts[:-1], cuts[1:]], 1)[order]
    weight = np.where(label == 1, 0.5 / max((label == 1).mean(), 1e-9), 0.5 / max((label == 0).mean(), 1e-9)).astype(np.float32)
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    out, bias = random.normal(0, 0.1, (SIZE, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = [np.full_like(p, 1e-8) for p in (vectors, out, bias)]
    for epoch in range(EPOCHS):
        shuffled = random.permutation(len(label))
        for at in range(0, len(shuffled), BATCH):
            rows = shuffled[at : at + BATCH]
            x = np.zeros((len(rows), BUCKETS), np.float32)
            for i, (start, end) in enumerate(cuts[rows]):
                x[i, buckets[start:end]] = counts[start:end] / max(counts[start:end].sum(), 1)
            hidden = x @ vectors
            logits = hidden @ out + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(rows)), label[rows]] -= 1
            error = chance * weight[rows, None] / len(rows)
            steps = (x.T @ (error @ out.T), hidden.T @ error, error.sum(0))
            for value, step, total in zip((vectors, out, bias), steps, seen):
                total += step * step
                value -= RATE * step / np.sqrt(total)
    log_odds = (vectors @ (out[:, 1] - out[:, 0])).astype(np.float64)
    return pa.table({"weights": pa.array([log_odds], pa.list_(pa.float64())), "bias": pa.array([float(bias[1] - bias[0])])})


def train(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Fit the model on at most about ``MAX_TRAINING_ROWS`` rows whose ``label`` is 0 or 1.

    Whole texts are used; null texts are empty. Training runs in one task over
    the bounded sample. Without rows every text scores one half.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    share = min(1.0, MAX_TRAINING_ROWS / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = chosen.mapInArrow(_counts, "label int, buckets array<int>, counts array<float>")
    found = counts.withColumn("sample", F.lit(0)).groupBy("sample").applyInArrow(_descend, "weights array<double>, bias double").collect()
    return QualityModel(np.array(found[0].weights), found[0].bias) if found else QualityModel(np.zeros(BUCKETS), 0.0)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The probability of class 1 for the whole ``text``; null and empty texts get the classes' bias alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for part in blocks(texts):
            for buckets, begins in features(texts[part]):
                sums = np.concatenate([[0.0], np.cumsum(model.weights[buckets])])
                total[part] += sums[begins[1:]] - sums[begins[:-1]]
                count[part] += np.diff(begins)
        return pa.array(1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias))))

    return score(F.col(text))
