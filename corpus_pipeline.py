"""Corpus preparation: from raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder); what it returns is written as a Parquet table that the
next stage reads. All but the last keep the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import language, pii, quality, simhash
from eventide.llm.common import prepare, read_table, stored
from eventide.llm.queries import pack_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or two languages fit equally well."""
    prepare(spark)
    model = language.fit_language_model(read_table(spark, folder, "documents"))
    found = language.identify_language(docs.select(F.struct(docs.columns).alias("given"), "text"), model)
    accepted = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= language.UNDECIDED)
    return found.where(accepted).select("given.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores under its threshold."""
    prepare(spark)
    model = quality.fit_quality_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    found = quality.score_quality(docs.select(F.struct(docs.columns).alias("given"), "text"), model)
    return found.where("predicted = 1").select("given.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near duplicates."""
    prepare(spark)
    return simhash.drop_near_duplicates(docs, words=3, distance=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, as in ``[EMAIL]``; ``n_chars`` follows the new text."""
    prepare(spark)
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences of 1024 tokens, one row for each piece."""
    prepare(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder`` and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
