"""The forest grown from counts: its splits, its independence of how rows are dealt, and saved models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanlytics.operators import models as M
from loanlytics.operators.forest import cut_points


def _rows(spark, n=4000):
    """Rows made up for the test: label 1 where the first two features lie on the same side of a half."""
    x = [F.crc32(F.concat_ws(":", F.lit(k), "id")) / 2**32 for k in range(3)]
    rows = spark.range(n).select("id", *[c.alias(f"x{i}") for i, c in enumerate(x)])
    return rows.select("id", array_to_vector(F.array("x0", "x1", "x2")).alias("x"),
                       ((F.col("x0") > 0.5) == (F.col("x1") > 0.5)).cast("int").alias("label"))


def _probabilities(model, rows):
    return {r.id: r.probability for r in M.positive_probability(model.transform(rows), ["id"]).collect()}


def test_trees_do_not_depend_on_how_rows_are_dealt(spark):
    rows = _rows(spark)
    found = [_probabilities(M.forest("x", num_trees=5).fit(dealt), rows)
             for dealt in (rows.repartition(3), rows.repartition(7).orderBy(F.desc("x")))]
    assert len(found[0]) == 4000 and found[0] == found[1]


def test_forest_learns_what_no_single_feature_tells(spark, tmp_path):
    rows = _rows(spark)
    model = M.forest("x", num_trees=30).fit(rows.where("id % 4 > 0"))
    scored = M.positive_probability(model.transform(rows.where("id % 4 = 0")), ["id", "label"]).collect()
    assert sum(r.prediction == r.label for r in scored) >= 0.95 * len(scored)

    PipelineModel([model]).save(str(tmp_path / "model"))
    assert _probabilities(PipelineModel.load(str(tmp_path / "model")), rows) == _probabilities(model, rows)


def test_a_tree_takes_the_split_with_the_least_impurity(spark):
    rows = spark.range(400).selectExpr("id", "id % 10 AS v", "CAST(id % 10 >= 7 AS INT) AS label")
    model = M.forest("x", num_trees=3, max_depth=1).fit(rows.withColumn("x", array_to_vector(F.array(F.col("v").cast("double")))))
    assert np.array_equal(model.threshold, [[6.5]] * 3) and np.array_equal(model.share, [[0, 1]] * 3)


def test_cuts_part_all_values_if_they_are_few(spark):
    few, many = cut_points(spark.range(1000).selectExpr("array(id % 4 + 0D, id + 0D) AS x"))
    assert few.tolist() == [0.5, 1.5, 2.5]
    sizes = np.bincount(np.searchsorted(many, np.arange(1000)))
    assert len(sizes) == 32 and sizes.min() >= 25


def test_fit_without_rows_says_so(spark):
    with pytest.raises(ValueError, match="at least one row"):
        M.forest("x").fit(_rows(spark, 0))
