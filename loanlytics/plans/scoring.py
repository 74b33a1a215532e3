"""Scoring jobs over the applicant tables: preprocess, batch score, sample check, export."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.functions.columns import decision
from loanlytics.operators import models as M
from loanlytics.operators.applicants import applicant_features
from loanlytics.operators.sampling import sample_by_hash
from loanlytics.plans.applicant_tables import deduplicated_applications, labelled_applicants
from loanlytics.plans.training import published_forest, published_scaler
from loanlytics.sources import tables
from loanlytics.sources.sinks import to_json_record, write_json_lines, write_parquet
from loanlytics.sources.workspace import job_path


def _feature_reason():
    return (
        F.when(F.col("credit_history_length").isNull() | F.col("recent_activity").isNull(), F.lit("no_history"))
        .when(F.col("amt_income_total").isNull(), F.lit("missing_income"))
        .when(F.col("income_per_fam_member").isNull(), F.lit("bad_family_size"))
        .when(F.col("years_employed").isNull(), F.lit("missing_employment"))
        .when(F.col("age").isNull(), F.lit("missing_age"))
    )


def _preprocess(spark: SparkSession, data_dir: str, dedup: DataFrame, out: str,
                scaler: PipelineModel | None = None) -> DataFrame:
    """Features of ``dedup`` scaled with the saved scaler (or the given scaler stages)."""
    scaler = scaler or published_scaler(spark, data_dir)
    feats = applicant_features(dedup, tables.credit_history(spark, data_dir)).withColumn("reason", _feature_reason())
    # Features are staged once; the error table and the scaled rows read them.
    feats = write_parquet(feats, f"{out}/features")
    write_parquet(feats.where(F.col("reason").isNotNull()).select("id", "reason"), f"{out}/errors")
    ok = feats.where(F.col("reason").isNull()).drop("reason")
    processed = scaler.transform(ok).select(
        "id",
        vector_to_array(F.col(M.FEATURES_VEC)).alias("features"),
        vector_to_array(F.col(M.SCALED_VEC)).alias("scaled_features"),
    )
    return write_parquet(processed, f"{out}/processed")


def preprocess_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled core feature vectors of every deduplicated applicant, with the saved scaler.

    Rows with a missing feature go to an error table with a reason.
    """
    return _preprocess(spark, data_dir, deduplicated_applications(spark, data_dir),
                       job_path(spark, data_dir, "preprocess"))


def _score_processed(processed: DataFrame, model) -> DataFrame:
    forest = model.stages[-1]
    vec = M.with_vector(processed, "scaled_features", M.SCALED_VEC)
    scored = M.positive_probability(forest.transform(vec), ["id"])
    return scored.withColumn("decision", decision("prediction"))


def _scaler_of(model: PipelineModel) -> PipelineModel:
    """The assembler and scaler stages of a published scaler + forest pipeline."""
    return PipelineModel(list(model.stages[:-1]))


def batch_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probability, prediction and Approved/Rejected decision per preprocessed applicant.

    The published pipeline is loaded once; its scaler stages preprocess the
    applicants and its forest scores them.
    """
    model = published_forest(spark, data_dir)
    processed = _preprocess(spark, data_dir, deduplicated_applications(spark, data_dir),
                            job_path(spark, data_dir, "preprocess"), _scaler_of(model))
    scored = _score_processed(processed, model)
    return write_parquet(scored, job_path(spark, data_dir, "batch_score", "scored"))


def sample_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-percent applicant sample preprocessed, scored and shown beside its label."""
    model = published_forest(spark, data_dir)
    out = job_path(spark, data_dir, "sample_check")
    sample = write_parquet(sample_by_hash(deduplicated_applications(spark, data_dir), "id", 0.1), f"{out}/raw")
    processed = _preprocess(spark, data_dir, sample, out, _scaler_of(model))
    scored = _score_processed(processed, model)
    labels = labelled_applicants(spark, data_dir).select("id", "label")
    return scored.join(labels, "id", "left").select("id", "label", "probability", "prediction", "decision")


def sample_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ten percent of the deduplicated applicants, chosen by hashed id."""
    sample = sample_by_hash(deduplicated_applications(spark, data_dir), "id", 0.1)
    return sample.select("id", "amt_income_total", "name_income_type", "days_birth", "days_employed",
                         "cnt_fam_members")


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants as JSON Lines records with nulls kept."""
    labelled = labelled_applicants(spark, data_dir)
    records = labelled.select("id", to_json_record(labelled.columns).alias("record"))
    path = job_path(spark, data_dir, "export_json")
    write_json_lines(labelled, path)
    return records
