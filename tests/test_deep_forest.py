"""The forest of fully grown trees: leaves, repeatability and the hand-over from its upper levels."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from loanlytics.plans import training as TR


def _rows(spark, n=1500):
    """Rows made up for the test: label 1 in every second of 12 stripes of the first feature, which takes deep trees."""
    a, b = (F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(1200)) / 100 for name in ("a", "b"))
    rows = spark.range(n).select("id", a.alias("a"), b.alias("b"))
    return rows.select("id", array_to_vector(F.array("a", "b")).alias("x"), (F.floor("a") % 2).cast("int").alias("label"))


def test_comparison_takes_the_deep_forest_as_it_is_fitted_alone(spark, small_dir):
    compared = {r.model: r for r in TR.compare_models(spark, small_dir).collect()}
    assert set(compared) == {"logistic_l2", "forest", "deep_forest", "boosted"}
    alone = TR.fit_deep_forest(spark, small_dir).groupBy("label", "prediction").count().collect()
    counts = {(r.label, r.prediction): r["count"] for r in alone}
    deep = compared["deep_forest"]
    assert [deep.tn, deep.fp, deep.fn, deep.tp] == [counts.get(k, 0) for k in ((0, 0.0), (0, 1.0), (1, 0.0), (1, 1.0))]
