"""Backtests on what was known at an earlier month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.functions.columns import all_not_null, core_feature_columns, status_label
from loanlytics.operators import metrics as MT
from loanlytics.operators import models as M
from loanlytics.operators.history import history_snapshots
from loanlytics.plans.applicant_tables import deduplicated_applications
from loanlytics.plans.training import fit_rows
from loanlytics.schemas import CORE_FEATURES
from loanlytics.sources import tables
from loanlytics.sources.sinks import write_parquet
from loanlytics.sources.workspace import job_path

TRAIN_CUT_OFF = -24
TEST_CUT_OFF = -12


def applicant_snapshots(spark: SparkSession, data_dir: str, cut_offs: list[int]) -> DataFrame:
    """(id, cut_off, label, core features) of each applicant as known at each cut-off month.

    The label is that of the most frequent status of the twelve months that
    follow; applicants without a known month, label or feature are left out.
    """
    known = history_snapshots(tables.credit_history(spark, data_dir), cut_offs)
    joined = deduplicated_applications(spark, data_dir).join(known, "id")
    rows = joined.select("id", "cut_off", status_label("next_status").alias("label"), *core_feature_columns())
    return rows.where(all_not_null(["label", *CORE_FEATURES]))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the forest on the snapshot of one month and scores that of a year later.

    Accuracy and both ROC areas are written beside the scored rows.
    """
    base = job_path(spark, data_dir, "out_of_time_backtest")
    rows = write_parquet(applicant_snapshots(spark, data_dir, [TRAIN_CUT_OFF, TEST_CUT_OFF]), f"{base}/snapshots")
    train = rows.where(F.col("cut_off") == TRAIN_CUT_OFF)
    test = rows.where(F.col("cut_off") == TEST_CUT_OFF)
    scaler = M.fit_unit_variance_scaler(train)
    fitting = fit_rows(M.with_double_label(scaler.transform(train)))
    try:
        model = M.forest(M.SCALED_VEC, "_label_d").fit(fitting)
    finally:
        fitting.unpersist()
    scored = write_parquet(M.positive_probability(
        model.transform(scaler.transform(test)), ["id", "label", "credit_history_length", "recent_activity"]), f"{base}/scored")
    areas = MT.roc_auc_score(scored, "probability").select("n_pos", "n_neg", F.col("auc").alias("auc_score"))
    write_parquet(MT.hard_metrics(MT.confusion_wide(scored)).crossJoin(areas), f"{base}/report")
    return scored
