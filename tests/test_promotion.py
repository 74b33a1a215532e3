"""Promotion of a retrained forest: metrics against plain counts, and the record that later jobs follow."""

from __future__ import annotations

import pytest

from conftest import data_dir
from loanlytics.operators import models as M
from loanlytics.plans import promotion
from loanlytics.plans.portfolio import labels_after_corrections
from loanlytics.plans.training import published_forest, split_train_test


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_better_model_on_unseen_applicants_is_promoted(spark, scale):
    folder = data_dir(scale)
    report = {r.model: r for r in promotion.retrain_and_promote(spark, folder).collect()}
    rows = promotion.corrected_training_rows(spark, folder)
    test = rows.where("split = 'test'")
    seen = split_train_test(spark, folder).where("split = 'train'")
    assert test.join(seen, "id", "left_semi").count() == 0
    labels = {r.id: r.corrected_label for r in labels_after_corrections(spark, folder).collect()}
    assert all(labels[r.id] == r.label for r in test.collect())

    scored = M.positive_probability(published_forest(spark, folder).transform(test), ["label"]).collect()
    good = [r.probability for r in scored if r.label == 1]
    bad = [r.probability for r in scored if r.label == 0]
    area = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    published, retrained = report["published"], report["retrained"]
    assert published.n_test == retrained.n_test == len(scored)
    assert published.auc_score == pytest.approx(area)
    assert published.accuracy == pytest.approx(sum(r.prediction == r.label for r in scored) / len(scored))
    assert retrained.promoted == (retrained.auc_score > published.auc_score) != published.promoted

    chosen = M.positive_probability(promotion.promoted_forest(spark, folder).transform(test), ["label"]).collect()
    correct = sum(r.prediction == r.label for r in chosen) / len(chosen)
    assert correct == pytest.approx(next(r.accuracy for r in report.values() if r.promoted))
    assert {r.model: r for r in promotion.retrain_and_promote(spark, folder).collect()} == report
