"""Splits, folds, codes, terms and metrics against reference SQL, plus their laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import duck
from loanlytics.operators import metrics as MT
from loanlytics.plans import evaluation as EV
from loanlytics.plans import training as TR


def test_fold_sizes_differ_by_at_most_one(spark, small_dir):
    sizes = [r["count"] for r in TR.assign_folds(spark, small_dir).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    strat = TR.assign_stratified_folds(spark, small_dir).groupBy("label", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in strat if r["label"] == label]
        assert max(s) - min(s) <= 1


def test_exact_split_size_and_partitioning(spark, small_dir):
    a = {(r.id, r.split) for r in TR.split_exact(spark, small_dir).collect()}
    n = len(a)
    assert sum(1 for _, s in a if s == "test") == math.ceil(0.3 * n)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {(r.id, r.split) for r in TR.split_exact(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_approx_auc_within_bound(spark, medium_dir):
    con = duck(medium_dir)
    from loanlytics.plans.applicant_tables import MODELLING_ROWS_SQL

    exact = con.sql(f"""
        WITH s AS (SELECT label, income_per_fam_member / (income_per_fam_member + 100000.0) AS score
                   FROM ({MODELLING_ROWS_SQL})),
        per AS (SELECT score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
                FROM s GROUP BY score),
        r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                                       AND 1 PRECEDING), 0) AS below FROM per)
        SELECT sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) FROM r""").fetchall()[0][0]
    got = EV.approx_roc_auc(spark, medium_dir).collect()[0]
    assert abs(got.auc - exact) <= 0.005


def test_approx_auc_of_scores_closer_than_the_finest_bins(spark):
    # positives and negatives alternate within a billionth: the area is (1 + 2 + ... + 50) / 50^2
    rows = [(0.5 + i * 1e-11, i % 2) for i in range(100)]
    got = MT.approx_roc_auc(spark.createDataFrame(rows, "score double, label int")).first()
    assert (got.n_pos, got.n_neg, got.max_error) == (50, 50, 0.0)
    assert abs(got.auc - 0.51) < 1e-12


def test_standardized_train_rows_have_zero_mean(spark, small_dir):
    rows = TR.standardize_features(spark, small_dir).where("split = 'train'").collect()
    n = len(rows)
    for k in range(6):
        vals = [r.z_features[k] for r in rows]
        mean = sum(vals) / n
        var = sum((v - mean) ** 2 for v in vals) / n
        assert abs(mean) < 1e-9
        assert abs(var - 1.0) < 1e-9 or var == 0.0


def test_vocabulary_refuses_oversized_columns(spark):
    from loanlytics.operators import encoding as E

    df = spark.range(30).selectExpr("cast(id AS string) AS c", "cast(id % 2 AS string) AS d")
    codes = E.fit_category_codes(df, ["c", "d"], "alphabet")
    assert E.collect_vocabulary(codes, max_values=30)["d"] == ["0", "1"]
    with pytest.raises(ValueError):
        E.collect_vocabulary(codes, max_values=10)


def test_codes_have_no_limit_on_distinct_values(spark):
    from loanlytics.operators import encoding as EN

    rows = spark.range(12_000).select((F.col("id") % 11_000).cast("string").alias("many"), F.lit("x").alias("one"))
    codes = EN.fit_category_codes(rows, ["many", "one"], "frequency")
    found = {(r.column_name, r.value): r.code for r in codes.collect()}
    order = sorted((str(i) for i in range(11_000)), key=lambda v: (-(1 + (int(v) < 1000)), v))
    assert found == {("one", "x"): 0} | {("many", v): i for i, v in enumerate(order)}
    coded = EN.with_codes(rows, codes, ["many", "one"])
    assert coded.where("one_code != 0").count() == 0 and coded.agg(F.max("many_code")).first()[0] == 10_999
