"""Cleans a table of documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with
the columns of ``docs``; the last one returns the kept documents' encodings.
``run`` writes every stage's result as Parquet below ``spark.checkpoint.dir``
and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.decontamination import find_contained
from loanlytics.llm.language_id import has_letter, is_held_out, predict_language, train_language_model
from loanlytics.llm.ngram_join import link_similar
from loanlytics.llm.piece_encoding import default_model_path, encode_text
from loanlytics.llm.secret_scan import redact_secrets
from loanlytics.llm.tables import read_corpus
from loanlytics.sources.sinks import write_parquet
from loanlytics.sources.workspace import job_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts in none of the languages that documents name: null, empty, without a letter, or random letters.

    When no document names its language, none is known to compare with, and
    every text with a letter stays.
    """
    model = train_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    return docs.where(predict_language(F.col("text"), model, spark)["is_known"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group, and one of rows that repeat it.

    Near copies share four fifths of their five-word n-grams, so that a copy
    with some new text around it is found as well.
    """
    groups = link_similar(docs, words=5, percent=80)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = find_contained(docs, read_corpus(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps every document, with its secrets blanked out."""
    return docs.withColumn("text", redact_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return docs.select("doc_id", encode_text(docs, default_model_path()).alias("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, data_dir), job_path(spark, data_dir, "corpus_pipeline", name))
    return docs
