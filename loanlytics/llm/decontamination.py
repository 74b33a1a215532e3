"""Finds benchmark items inside documents by MinHash containment search.

An item's sketch holds its smallest shingle hashes. Items are partitioned by
size: one of n shingles keeps so many that, at the containment asked for, a
document cannot hold the item without holding one of them. The document's own
size plays no part, so a short item is found in a document of any length.
Documents that share a sketch value are then verified on the whole shingle
sets of both. Documents are read once and never shuffled; only the rows that
share a sketch value go on.

Defined results: a null text or one without words has no shingles and matches
nothing; a text of fewer words than a shingle is one shingle, so that a very
short item is only found in a document that consists of it. Equal items and
repeated rows each give their own result rows; an empty table on either side
gives an empty result. Other columns play no part.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus
from loanlytics.llm.words import alphanumeric_words, shingle_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8

# Shingles of the items that are compared with all documents in one pass.
BLOCK_SHINGLES = 200_000


def sketch_size(n_shingles: F.Column, containment: float = CONTAINMENT) -> F.Column:
    """How many of n smallest hashes a set keeps so that none can contain it and miss all of them."""
    return (n_shingles - F.ceil(n_shingles * F.lit(containment)) + 1).cast("int")


def benchmark_sketches(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item, set_id, shingles, sketch): each item's sorted distinct shingle hashes and the smallest of them.

    Items with equal shingles share ``set_id``.
    """
    sets = items.select(items[item_id].alias("item"), F.sort_array(F.array_distinct(
        shingle_hashes(alphanumeric_words(items[text]), SHINGLE_WORDS))).alias("shingles"))
    return sets.where(F.size("shingles") > 0).select(
        "item", F.xxhash64("shingles").alias("set_id"), "shingles",
        F.slice("shingles", F.lit(1), sketch_size(F.size("shingles"))).alias("sketch"))


def find_contained(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, item_id, containment) of each document and each item that it holds.

    The items are compared in blocks of about ``BLOCK_SHINGLES`` shingles, one
    pass over the documents each, so what a task keeps of them is bounded.
    """
    sketches = benchmark_sketches(items, item_id, text)
    total = sketches.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_SHINGLES) or 1
    shingles = docs.select(docs[doc_id].alias("doc"),
                           shingle_hashes(alphanumeric_words(docs[text]), SHINGLE_WORDS).alias("held"))
    found = None
    for block in range(blocks):
        part = _contained_in_block(shingles, sketches.where(F.pmod("set_id", F.lit(blocks)) == block))
        found = part if found is None else found.union(part)
    return found.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "containment")


def _contained_in_block(shingles: DataFrame, sketches: DataFrame) -> DataFrame:
    """What ``find_contained`` returns, for one block; all tables broadcast here are parts of the block."""
    sets = sketches.dropDuplicates(["set_id"]).select("set_id", "shingles", "sketch")
    values = sets.select(F.explode("sketch").alias("value"), "set_id")
    sought = sorted({row["value"] for row in values.collect()})
    sharing = shingles.select(
        "doc", "held", F.array_intersect("held", F.from_json(F.lit(str(sought)), "array<bigint>")).alias("shared"),
    ).where(F.size("shared") > 0)
    candidates = (
        sharing.select("*", F.explode("shared").alias("value"))
        .join(F.broadcast(values), "value").join(F.broadcast(sets), "set_id")
        # a set that shares several sketch values is taken up at one of them
        .where(F.get(F.array_intersect("sketch", "shared"), F.lit(0)) == F.col("value")))
    held = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    verified = candidates.select("doc", "set_id", held.alias("containment")).where(
        F.col("containment") >= CONTAINMENT)
    return verified.join(F.broadcast(sketches.select("set_id", "item")), "set_id").select("doc", "item", "containment")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of its shingles found there."""
    return find_contained(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
