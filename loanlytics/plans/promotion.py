"""Retraining of the deployed forest, and the choice between it and the published one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.functions.columns import all_not_null
from loanlytics.operators import metrics as MT
from loanlytics.operators import models as M
from loanlytics.operators.applicants import applicant_features
from loanlytics.operators.sampling import split_by_hash
from loanlytics.plans.applicant_tables import deduplicated_applications
from loanlytics.plans.portfolio import labels_after_corrections
from loanlytics.plans.training import fit_rows, forest_path, published_forest
from loanlytics.schemas import CORE_FEATURES
from loanlytics.sources import tables
from loanlytics.sources.sinks import write_parquet
from loanlytics.sources.workspace import job_path, numbered_folders


def corrected_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns (id, core features, label, split) of applicants with all features, labelled by their corrected history."""
    features = applicant_features(deduplicated_applications(spark, data_dir), tables.credit_history(spark, data_dir))
    months = job_path(spark, data_dir, "promotion", "corrected_history")
    labels = labels_after_corrections(spark, data_dir, months).select("id", F.col("corrected_label").alias("label"))
    rows = features.join(labels, "id").where(all_not_null(["label", *CORE_FEATURES]))
    return write_parquet(split_by_hash(rows.select("id", *CORE_FEATURES, "label"), "id", 0.7),
                         job_path(spark, data_dir, "promotion", "rows"))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrains the forest on corrected labels and promotes it if it ranks held-out applicants better.

    Both models score the same applicants, whom neither was trained on. Every
    retrained model is saved in a folder of its own beside the published one;
    ``promoted_forest`` loads the one that was promoted last.
    """
    base = job_path(spark, data_dir, "promotion")
    published = published_forest(spark, data_dir)
    rows = corrected_training_rows(spark, data_dir)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    scaler = M.fit_unit_variance_scaler(train)
    fitting = fit_rows(M.with_double_label(scaler.transform(train)))
    try:
        forest = M.forest(M.SCALED_VEC, "_label_d").fit(fitting)
    finally:
        fitting.unpersist()
    number = max(numbered_folders(spark, base, "model"), default=0) + 1
    path = f"{base}/model={number}"
    PipelineModel([*scaler.stages, forest]).save(path)

    models = {"retrained": PipelineModel.load(path), "published": published}
    scored = [M.positive_probability(model.transform(test), ["id", "label"]).withColumn("model", F.lit(name))
              for name, model in models.items()]
    scored = write_parquet(scored[0].unionByName(scored[1]), f"{base}/scored")
    areas = MT.roc_auc_score(scored, "probability", "label", ["model"]).select("model", F.col("auc").alias("auc_score"))
    hard = MT.hard_metrics(MT.confusion_wide(scored, "label", "prediction", ["model"]))
    report = {row["model"]: row for row in hard.join(areas, "model", "left").select(
        "model", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_test"),
        "accuracy", "auc_hard", "auc_score").collect()}
    area = {name: report[name]["auc_score"] if name in report else None for name in models}
    better = None not in area.values() and area["retrained"] > area["published"]
    promoted = "retrained" if better else "published"
    choice = spark.createDataFrame([(number, promoted, path if better else forest_path(spark, data_dir))],
                                   "number int, model string, path string")
    choice.write.mode("append").parquet(f"{base}/choices")
    return spark.createDataFrame(
        [(*(report[name] if name in report else (name, 0, None, None, None)), name == promoted) for name in models],
        "model string, n_test bigint, accuracy double, auc_hard double, auc_score double, promoted boolean")


def promoted_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The scaler and forest that ``retrain_and_promote`` last chose; the published ones if it never ran."""
    base = job_path(spark, data_dir, "promotion")
    if not numbered_folders(spark, base, "model"):
        return published_forest(spark, data_dir)
    last = spark.read.parquet(f"{base}/choices").orderBy(F.col("number").desc()).first()
    return PipelineModel.load(last["path"])
