"""The skew-split join returns exactly what a plain join returns, hot key or not."""

from __future__ import annotations

from loanlytics.operators.joins import hot_keys, skew_split_join


def test_skew_split_join_equals_plain_join(spark):
    # Made-up rows: key 1 holds most of the big side, key 4 has no partner, key 5 only a partner.
    big = spark.createDataFrame(
        [(1, i) for i in range(500)] + [(2, 1), (2, 2), (3, 1), (4, 9), (None, 7)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, "e")], "k long, w string")
    for how in ("inner", "left"):
        want = sorted(big.join(small, "k", how).collect(), key=str)
        got = sorted(skew_split_join(big, small, "k", how, min_share=0.1).collect(), key=str)
        assert got == want
    assert [r.k for r in hot_keys(big, "k", 0.1).collect()] == [1]


def test_rows_of_ordinary_keys_are_not_broadcast(spark, tmp_path):
    # Repeated values compress so well that a file of many rows looks small enough to broadcast.
    spark.range(200_000).selectExpr("id % 1000 AS k", "1 AS v").write.parquet(f"{tmp_path}/big")
    spark.range(1000).selectExpr("id AS k", "rand(1) AS w").write.parquet(f"{tmp_path}/small")
    big, small = spark.read.parquet(f"{tmp_path}/big"), spark.read.parquet(f"{tmp_path}/small")
    for how in ("inner", "left"):
        plan = skew_split_join(big, small, "k", how)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
