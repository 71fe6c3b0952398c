"""A training corpus from raw documents: clean, deduplicate, pseudonymise, mix and tokenise.

Each stage takes the session, the documents the stage before kept and the data
folder, and returns a DataFrame. All but the last return the documents'
columns, so stages can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm import mixing, pii, queries, simhash, toxicity
from folioflow.llm.common import free_name, table, written


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score below one half; null and empty texts stay."""
    model = toxicity.train(queries.documents_with_labels(spark, sf_dir, "toxic"))
    score = free_name(docs, "score")
    return toxicity.with_toxicity_score(docs, model, score).where(F.col(score) < 0.5).drop(score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.one_per_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in their texts and the length brought up to date."""
    named = docs.withColumn("text", pii.pseudonym_column(pii.secret_key())["text"])
    return named.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of languages below their target weight repeated as often as it takes."""
    return mixing.repeated_to_weights(docs, queries.LANGUAGE_WEIGHTS, docs, "lang")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, ready for training, and their number."""
    return docs.select("doc_id", "lang", "source", queries.bpe.token_column(queries.read_vocabulary()).alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", keep_one_copy),
    ("personal_data", replace_personal_data),
    ("mixing", mix_languages),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again as the next one's input."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
