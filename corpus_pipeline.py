"""From raw documents to token ids: quality, language, near copies, source mix, encoding.

Each stage takes (spark, documents, folder) and returns the documents it keeps,
with the same columns; the last returns their token ids. `folder` holds the
labels that the models learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, jaccard_join, language, mixing, quality
from eventide.session import materialize, new_work_dir

#: A text whose best language has less than this confidence is in no language.
LEAST_LANGUAGE_SCORE = 0.4


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose text packs at least as well beside good text as the pass score asks."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_quality(quality.training_rows(documents, labels))
    scored = quality.score_quality(documents, model)
    return scored.where(F.col("quality_score") >= quality.PASS_SCORE).select(*documents.columns)


def documents_in_a_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the languages that the labelled ones have."""
    found = language.predict_language(documents, language.fit_languages(language.training_rows(documents)))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*documents.columns)


def without_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group linked by 80 % equal five-word shingles."""
    return jaccard_join.one_of_each(documents).select(*documents.columns)


def mixed_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weight of their source asks; a small source may come up to four times."""
    sizes = materialize(documents.select("doc_id", "source", mixing.words("text").alias("tokens")))
    return mixing.mix(documents, mixing.mixing_plan(sizes), tokens=mixing.words("text")).select(*documents.columns)


def token_ids(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Ids of each document's text, with their number."""
    return bpe.encode(documents, bpe.read_tokenizer("byte_bpe_50k.json")).drop("text")


STAGES = [
    ("quality", good_documents),
    ("language", documents_in_a_language),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents`; each writes its result before the next one reads it."""
    work = new_work_dir(spark, "corpus_pipeline")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{work}/{number}")
        documents = spark.read.parquet(f"{work}/{number}")
    return documents
