"""Model fits against an independent Newton solver, and the laws of forests, scoring and publishing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlytics.plans import scoring as SC
from loanlytics.plans import training as TR
from loanlytics.schemas import CORE_FEATURES


def _newton(x: np.ndarray, y: np.ndarray, l2: float = 0.0, iters: int = 100) -> np.ndarray:
    """Minimises summed log loss + l2/2 * ||w||^2 (intercept free) by Newton's method."""
    a = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(a.shape[1])
    pen = np.full(a.shape[1], l2)
    pen[0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-a @ w))
        grad = a.T @ (p - y) + pen * w
        hess = (a * (p * (1 - p))[:, None]).T @ a + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def _mean_log_loss(x, y, w):
    z = w[0] + x @ w[1:]
    return float(np.mean(np.logaddexp(0.0, z) - y * z))


@pytest.fixture(scope="module")
def sets(spark, small_dir):
    rows = TR.prepare_training_sets(spark, small_dir).where("split = 'train'").collect()
    x = np.array([r.scaled_features for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    return x, y


def test_unregularised_logistic_reaches_the_optimum(spark, small_dir, sets):
    x, y = sets
    coef = {r.term: r.coefficient for r in TR.fit_logistic(spark, small_dir).collect()}
    w = np.array([coef["intercept"]] + [coef[c] for c in CORE_FEATURES])
    best = _newton(x, y)
    assert abs(_mean_log_loss(x, y, w) - _mean_log_loss(x, y, best)) < 1e-6


def test_l2_logistic_matches_the_penalised_minimiser(spark, small_dir):
    rows = TR.standardize_features(spark, small_dir).where("split = 'train'").collect()
    x = np.array([r.z_features for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    coef = {r.term: r.coefficient for r in TR.fit_logistic_l2(spark, small_dir).collect()}
    got = np.array([coef["intercept"]] + [coef[c] for c in CORE_FEATURES])
    want = _newton(x, y, l2=1.0)
    assert np.allclose(got, want, rtol=1e-4, atol=1e-5), (got, want)


def test_forest_is_repeatable_and_bounded(spark, small_dir):
    a = {r.id: (r.probability, r.prediction) for r in TR.fit_forest(spark, small_dir).collect()}
    b = {r.id: (r.probability, r.prediction) for r in TR.fit_forest(spark, small_dir).collect()}
    assert a == b
    for p, pred in a.values():
        assert 0.0 <= p <= 1.0
        assert pred == (1.0 if p > 0.5 else 0.0)


def test_published_models_round_trip_exactly(spark, small_dir):
    rows = {r.model: r for r in TR.model_round_trip(spark, small_dir).collect()}
    assert set(rows) == {"logistic", "forest"}
    assert all(r.n_mismatch == 0 and r.n_rows > 0 for r in rows.values())


def test_published_forest_beats_chance(spark, medium_dir):
    report = {r.model: r for r in TR.train_publish_models(spark, medium_dir).collect()}
    for r in report.values():
        for v in (r.accuracy, r.auc_hard, r.auc_score):
            assert 0.0 <= v <= 1.0
    assert report["forest"].auc_score > 0.6


def test_batch_scores_agree_with_sample_check(spark, small_dir):
    batch = {r.id: r for r in SC.batch_score_applications(spark, small_dir).collect()}
    for r in batch.values():
        assert r.decision == ("Approved" if r.prediction == 1.0 else "Rejected")
    sample = SC.sample_score_check(spark, small_dir).collect()
    assert sample
    for r in sample:
        assert r.prediction == batch[r.id].prediction
        assert r.probability == pytest.approx(batch[r.id].probability)


def test_preprocessing_uses_the_saved_scaler(spark, small_dir):
    processed = SC.preprocess_for_scoring(spark, small_dir)
    row = processed.where(F.col("features")[2] > 0).first()
    std = {r.feature: r.std for r in TR.scale_without_centering(spark, small_dir).collect()}
    for i, c in enumerate(CORE_FEATURES):
        if std[c]:
            assert row.scaled_features[i] == pytest.approx(row.features[i] / std[c], rel=1e-9)


@pytest.mark.parametrize("job", [TR.fit_boosted_trees, TR.fit_deep_forest], ids=["boosted", "deep_forest"])
def test_tree_ensembles_are_bounded_and_beat_chance(spark, small_dir, job):
    from loanlytics.operators.metrics import roc_auc_score

    scored = job(spark, small_dir)
    rows = scored.collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    assert roc_auc_score(scored, "probability", "label").collect()[0].auc > 0.6
    if job is TR.fit_boosted_trees:
        again = {r.id: r.probability for r in job(spark, small_dir).collect()}
        assert again == {r.id: r.probability for r in rows}


def test_forest_depends_on_rows_and_seed_alone(spark):
    rows = spark.range(12_000).select(
        "id", F.array(*[F.crc32(F.concat_ws(":", F.lit(k), "id")) / 2**32 for k in range(6)]).alias("x"),
        (F.crc32(F.col("id").cast("string")) % 2).cast("int").alias("label"), F.lit("train").alias("split"))
    probabilities = []
    for layout in (rows.repartition(3), rows.repartition(7).orderBy(F.desc("label"))):
        train, _ = TR._train_test(layout, "x")
        scored = TR._fit_and_score(TR.M.forest("_x", "_label_d").setNumTrees(5), train, train.where("id < 200"))
        probabilities.append({r.id: r.probability for r in scored.collect()})
    assert len(probabilities[0]) == 200 and probabilities[0] == probabilities[1]


def test_fit_partitions_do_not_follow_the_cores(spark):
    fitting = TR._fit_input(spark.range(10), 1_000_000)
    assert fitting.rdd.getNumPartitions() == TR.FIT_PARTITIONS
    fitting.unpersist()


def test_fits_leave_the_prepared_sets_and_the_published_models(spark, small_dir):
    sets = TR.prepare_training_sets(spark, small_dir)
    TR.train_publish_models(spark, small_dir)
    before, published = sorted(sets.collect()), TR.published_forest(spark, small_dir).uid
    for fit in (TR.fit_logistic, TR.fit_forest, TR.model_round_trip, TR.scale_without_centering):
        fit(spark, small_dir)
    assert sorted(sets.collect()) == before
    assert TR.published_forest(spark, small_dir).uid == published


def test_large_fits_keep_rows_with_like_features_together(spark):
    rows = spark.range(500).selectExpr("id", "array(id * 7 % 500 + 0D) AS scaled_features")
    for n_rows, order in ((1_000_000, "scaled_features"), (100_000, "id")):
        fitting = TR._fit_input(rows, n_rows)
        dealt = fitting.withColumn("part", F.spark_partition_id()).collect()
        assert dealt == sorted(dealt, key=lambda r: (r.part, r[order]))
        fitting.unpersist()
