"""Metric reports on a fixed income-based scoring rule over the modelling rows.

The rule makes the metrics checkable without a trained model; the same
operators report on model predictions in the training jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.operators import metrics as MT
from loanlytics.operators.metrics import stand_in_scores
from loanlytics.plans.applicant_tables import MODELLING_ROWS_SQL, modelling_rows


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, prediction) of the income rule, all four cells."""
    return MT.confusion_counts(stand_in_scores(modelling_rows(spark, data_dir)))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the income rule, with averages."""
    return MT.class_report(stand_in_scores(modelling_rows(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the income rule from hard predictions and from scores."""
    scored = stand_in_scores(modelling_rows(spark, data_dir))
    hard = MT.hard_metrics(MT.confusion_wide(scored))
    exact = MT.roc_auc_score(scored, "score", "label")
    return hard.crossJoin(exact).select(
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("auc_hard")).alias("auc_hard"),
        F.col("auc").alias("auc_score"),
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of a per-member income score from a score histogram, error at most 0.005."""
    rows = modelling_rows(spark, data_dir)
    ipm = F.col("income_per_fam_member")
    scored = rows.select("label", (ipm / (ipm + F.lit(100000.0))).alias("score"))
    return MT.approx_roc_auc(scored, "score", "label", tolerance=0.005).select("n_pos", "n_neg", "auc")


# Reference SQL (DuckDB) for the income-rule reports above.

# Rounding goes through the shortest decimal form of the double, half up, so
# 85500 / 300000 = 0.285 rounds to 0.29 as written in decimal.
_ROUNDED = "CAST(round(CAST(CAST(amt_income_total / 300000.0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"

_SCORED_SQL = f"""
SELECT id, label, least(1.0, {_ROUNDED}) AS score,
       CASE WHEN least(1.0, {_ROUNDED}) >= 0.5 THEN 1 ELSE 0 END AS prediction
FROM ({MODELLING_ROWS_SQL})
"""

CONFUSION_COUNTS_SQL = f"""
WITH s AS ({_SCORED_SQL}),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS v(label, prediction))
SELECT CAST(cells.label AS INTEGER) AS label, CAST(cells.prediction AS INTEGER) AS prediction,
       count(s.id) AS n
FROM cells LEFT JOIN s ON s.label = cells.label AND s.prediction = cells.prediction
GROUP BY cells.label, cells.prediction
"""

_CONFUSION_WIDE_SQL = f"""
SELECT count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
FROM ({_SCORED_SQL})
"""

CLASS_REPORT_SQL = f"""
WITH w AS ({_CONFUSION_WIDE_SQL}),
c AS (SELECT tn, fp, fn, tp, tn + fp + fn + tp AS total,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1
      FROM w),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
                CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM c)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total > 0 THEN (tn + tp) / total ELSE 0.0 END, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN total > 0 THEN (p0 * (tn + fp) + p1 * (tp + fn)) / total ELSE 0.0 END,
       CASE WHEN total > 0 THEN (r0 * (tn + fp) + r1 * (tp + fn)) / total ELSE 0.0 END,
       CASE WHEN total > 0 THEN (f0 * (tn + fp) + f1 * (tp + fn)) / total ELSE 0.0 END, total FROM f
"""

ROC_AUC_SQL = f"""
WITH s AS ({_SCORED_SQL}),
per AS (SELECT score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg FROM s GROUP BY score),
ranked AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                                    AND 1 PRECEDING), 0) AS below FROM per),
w AS ({_CONFUSION_WIDE_SQL})
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
            ((SELECT tp / (tp + fn) FROM w) + (SELECT tn / (tn + fp) FROM w)) / 2 END AS auc_hard,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
            sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc_score
FROM ranked
"""
