"""The operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, bpe, mixing, neighbours, periods, pieces, pii, quality, sharding, simhash, similarity, toxicity
from .common import table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
SHARDS = 8
BROADCAST_LABELS = 2_000_000  # up to so many labels, some tens of megabytes, every task gets them all and no text is shuffled to meet its own


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in ``fold``, by the checksum of its id; a null id is in none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_documents(spark: SparkSession, folder: str, label: str, most: int, fold: tuple[int, int] | None = None) -> DataFrame:
    """Whole texts of about ``most`` labelled documents at most, none of them in the held-out ``fold`` (folds, fold).

    The sample is chosen by a hash of the id. Its size bounds the labels that
    are broadcast, so no text is shuffled to meet its label. Repeated labels
    count once.
    """
    labels = table(spark, folder, "labels").where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if fold:
        labels = labels.where(~in_fold(F.col("doc_id"), *fold))
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).groupBy("doc_id").agg(F.max(label).alias(label))
    return table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def documents_with_labels(spark: SparkSession, folder: str, label: str, fold: tuple[int, int] | None = None) -> DataFrame:
    """Whole texts of all documents with their ``label``, null where there is none or in the held-out ``fold`` (folds, fold).

    Repeated labels count once.
    """
    labels = table(spark, folder, "labels").where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if fold:
        labels = labels.where(~in_fold(F.col("doc_id"), *fold))
    few = labels.count() <= BROADCAST_LABELS
    labels = labels.groupBy("doc_id").agg(F.max(label).alias(label))
    return table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(labels) if few else labels, "doc_id", "left")


def _digests(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with the number of ``ids`` and digests of them and of ``decoded``."""
    return rows.select(
        *keep,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with the tokens of ``text``, their number, and digests of the tokens and of the decoded text."""
    vocabulary = read_vocabulary()
    tokens = docs.select(*keep, bpe.token_column(vocabulary).alias("ids"))
    return _digests(tokens.withColumn("decoded", bpe.text_column(vocabulary)), keep)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests."""
    return encoded_documents(table(spark, folder, "documents"), ["doc_id"])


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's languages and the rate at which it enters a mix of fixed language weights."""
    docs = table(spark, folder, "documents").withColumn("row", F.monotonically_increasing_id())
    return mixing.mix(docs, LANGUAGE_WEIGHTS, docs, "lang", ["row", "doc_id"]).drop("row")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, as links and components."""
    return similarity.similar_vectors(table(spark, folder, "embeddings"), 0.98)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of eight, its position there, and its shard once a ninth is added."""
    text = F.col("text").cast("binary")
    key = F.col("doc_id")
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("").cast("binary"))).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(key, sharding.shard_tree(SHARDS)).alias("shard"),
        sharding.shard_of(key, sharding.shard_tree(SHARDS, added=1)).alias("grown_shard"),
    )
    return sharding.with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from all texts and the labels outside the held-out fifth."""
    model = toxicity.train(documents_with_labels(spark, folder, "toxic", (5, 0)))
    scored = toxicity.with_toxicity_score(table(spark, folder, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near copies."""
    groups = simhash.near_copies(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from labels outside the held-out third."""
    model = quality.train(labelled_documents(spark, folder, "quality", quality.MAX_TRAINING_ROWS, (3, 1)))
    scored = table(spark, folder, "documents").select("doc_id", quality.quality_score(model).alias("score"))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data and secrets, and where they stand."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", pii.pseudonym_column(pii.secret_key()).alias("found")).select("doc_id", "found.text", "found.spans")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens by two tokenizers, the groups they align in, and how usual the linked tokens are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.aligned_documents(docs, read_vocabulary(name=BYTE_LEVEL_MODEL), read_vocabulary(name=PIECE_MODEL))
    return aligned.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded as pieces and decoded again: piece count and digests."""
    model = read_vocabulary(name=PIECE_MODEL)
    rows = table(spark, folder, "documents").select("doc_id", pieces.piece_column(model).alias("ids"))
    return _digests(rows.withColumn("decoded", pieces.piece_text_column(model)), ["doc_id"])


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Every document's runs of a repeated passage: their number, the most repeated one, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", periods.periodic_runs_column().alias("found")).select("doc_id", "found.*")
    # Of two runs the one with the greater length / period is more repeated; products compare exactly.
    best = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
