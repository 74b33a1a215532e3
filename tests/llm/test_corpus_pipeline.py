"""Stages of corpus preparation on rows made up for these tests."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_copies_with_a_fifth_of_new_text_are_removed(spark):
    text = " ".join(f"w{i}" for i in range(104))
    rows = [(1, text), (2, text + "".join(f" new{i}" for i in range(24))), (3, text + "".join(f" more{i}" for i in range(40)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_documents_stay_when_none_names_its_language(spark):
    rows = [(1, "some words", None), (2, "é", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_texts_in_no_language_are_dropped_and_clean_ones_kept(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path).select("doc_id", "text", "lang")
    rng = random.Random(5)
    noise = [(-1 - i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n)), "en")
             for i, n in enumerate((20, 200, 5000))]
    made = spark.createDataFrame([*noise, (-10, "ok", None), (-11, "12 !?", None), (-12, None, None)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(made), "").collect()}
    assert {r.doc_id for r in docs.where(docs["text"].rlike(r"\p{L}")).collect()} | {-10} == kept
