"""Merges into a keyed table against a plain dictionary, and what a failed merge leaves behind."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loanlytics.sources.keyed_table import merge_newest, read_keyed

SCHEMA = "id bigint, at int, text string"


def merge(spark, path, rows, **options):
    return merge_newest(spark, path, spark.createDataFrame(rows, SCHEMA), "id", ["at"], buckets=8, **options)


def test_merges_match_a_dictionary_in_any_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, 1, 2, 3]), rng.choice([None, "", "a", "b"]))
            for _ in range(300)]

    def order(row):
        return [(x is not None, x) for x in row[1:]]

    expected = {}
    for row in rows:
        if row[0] not in expected or order(row) > order(expected[row[0]]):
            expected[row[0]] = row
    for name, batches in (("a", [rows[:100], rows[100:], rows[:50]]), ("b", [rows[200:], [], rows[:200]])):
        for batch in batches:
            merged = merge(spark, str(tmp_path / name), batch)
        assert len(expected) == merged.count() and {tuple(r) for r in merged.collect()} == set(expected.values())
        assert {tuple(r) for r in read_keyed(spark, str(tmp_path / name), SCHEMA).collect()} == set(expected.values())


def test_only_touched_buckets_are_written_and_earlier_results_stay_readable(spark, tmp_path):
    path = str(tmp_path)
    assert read_keyed(spark, path, SCHEMA).count() == 0
    first = merge(spark, path, [(i, 1, "old") for i in range(100)])
    second = merge(spark, path, [(7, 2, "new")])
    assert len(list((tmp_path / "version=1" / "rows").glob("bucket=*"))) == 8
    assert len(list((tmp_path / "version=2" / "rows").glob("bucket=*"))) == 1
    assert first.where("text = 'old'").count() == 100
    assert (second.count(), second.where("text = 'new'").count()) == (100, 1)
    assert [tuple(r) for r in merge(spark, path, [(1, 0, "alone")], replace=True).collect()] == [(1, 0, "alone")]


def test_a_merge_that_dies_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path)
    merge(spark, path, [(i, 1, "old") for i in range(20)])
    failing = spark.createDataFrame([(3, 2, "new")], SCHEMA).withColumn("text", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        merge_newest(spark, path, failing, "id", ["at"])
    # all rows of the next version are there, but not the list that readers go by
    (tmp_path / "version=3" / "rows" / "bucket=1").mkdir(parents=True)
    assert read_keyed(spark, path, SCHEMA).where("text = 'old'").count() == 20
    assert merge(spark, path, [(3, 2, "new")]).where("text = 'new'").count() == 1
