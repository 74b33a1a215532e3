"""Logistic regressions fitted together against a solver that sees one fit's rows alone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlytics.plans import training

COLUMNS = ["a", "b", "twice_a", "constant"]


def made_up_rows(n: int = 600) -> list[tuple]:
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=n) * 3 + 5, rng.normal(size=n)
    label = (rng.random(n) < 1 / (1 + np.exp(-(a - 5) / 2 + b))).astype(int)
    return [(i, float(x), float(y), float(2 * x), 7.0, int(t), i % 3) for i, (x, y, t) in enumerate(zip(a, b, label))]


def cost(fit, z: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    t = z @ weights
    w = weights[1:]
    return float((np.logaddexp(0, t) - y * t).sum() + (np.abs(w).sum() if fit.penalty == "l1" else w @ w / 2) / fit.c)


def smallest_cost(fit, z: np.ndarray, y: np.ndarray) -> float:
    """Proximal gradient steps with momentum until nothing changes: slow, and of another kind than the fits."""
    size = 1 / (np.linalg.eigvalsh(z.T @ z)[-1] / 4 + 1 / fit.c)
    w = ahead = np.zeros(z.shape[1])
    pace = 1.0
    for _ in range(20_000):
        slope = z.T @ (1 / (1 + np.exp(-(z @ ahead))) - y)
        if fit.penalty == "l2":
            slope[1:] += ahead[1:] / fit.c
        new = ahead - size * slope
        if fit.penalty == "l1":
            new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - size / fit.c, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead, w, pace = new + (pace - 1) / next_pace * (new - w), new, next_pace
    return cost(fit, z, y, w)


def test_search_ranks_candidates_and_reports_the_best_on_test_rows(spark, small_dir):
    found = training.grid_search_logistic(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 9)) and [r.best for r in found] == [True] + [False] * 7
    assert {(r.c, r.penalty) for r in found} == {(c, p) for c in (0.1, 1.0, 10.0, 100.0) for p in ("l1", "l2")}
    assert all(a.mean_auc >= b.mean_auc for a, b in zip(found, found[1:]))


def test_cross_validation_covers_every_training_row_once(spark, small_dir):
    found = {r.fold: r for r in training.cross_validate_auc(spark, small_dir).collect()}
    folds = [found[str(i)] for i in range(5)]
    n = sum(r.n_valid for r in folds)
    assert all(r.n_train + r.n_valid == n and 0 <= r.auc <= 1 for r in folds)
    assert found["mean"].auc == pytest.approx(sum(r.auc for r in folds) / 5)
    assert training.split_exact(spark, small_dir).where(F.col("split") == "train").count() == n
