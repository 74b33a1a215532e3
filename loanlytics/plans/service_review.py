"""Judges the deployed service on its own decision log.

Each request counts once, by its latest document. Logged inputs are scored
again with the published forest, and logged decisions are set against what the
applicants' stored histories say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.functions.columns import days_to_years, decision, month_offset, status_label, utc_day, utc_week
from loanlytics.operators import models as M
from loanlytics.operators import requests as R
from loanlytics.operators.decisions import latest_per_key
from loanlytics.operators.history import history_stats
from loanlytics.operators.joins import skew_split_join
from loanlytics.operators.order import quantile_edges
from loanlytics.operators.sampling import split_by_hash
from loanlytics.plans.applicant_tables import (
    HISTORY_SUMMARY_SQL,
    MODAL_STATUS_SQL,
    deduplicated_applications,
    modelling_rows,
)
from loanlytics.plans.training import published_forest
from loanlytics.schemas import CORE_FEATURES
from loanlytics.sources import tables
from loanlytics.sources.sinks import write_parquet
from loanlytics.sources.workspace import job_path

SMALLEST_SHARE = 0.0001


def _latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(tables.decision_log(spark, data_dir), "request_id", "request_id").select(
        "request_id", "_doc.logged_at", F.col("_doc.prediction").alias("logged_decision"), "_doc.input_data")


def _replayed(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Every logged request with its features and, where its input is valid, the published forest's probability."""
    documents = _latest_documents(spark, data_dir).select("request_id", "logged_at", "logged_decision", "input_data.*")
    checked = R.validate(documents.withColumn("parse_ok", F.lit(True)).withColumn(
        "months_balance", month_offset("months_balance")))
    base = job_path(spark, data_dir, job)
    checked = write_parquet(checked, f"{base}/checked")
    columns = ["request_id", "logged_at", "logged_decision", "reason", "id", *CORE_FEATURES]
    features = R.request_features(checked.where(F.col("valid")))
    scored = M.positive_probability(published_forest(spark, data_dir).transform(features), columns)
    rejected = checked.where(~F.col("valid")).select(*columns[:5])
    return write_parquet(scored.unionByName(rejected, allowMissingColumns=True), f"{base}/replayed")


def replay_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which logged decisions would change if the published forest decided again."""
    replayed = _replayed(spark, data_dir, "replay_decision_log")
    again = F.when(F.col("reason").isNull(), decision("prediction"))
    return replayed.select("request_id", "logged_at", "logged_decision", "reason", "probability", again.alias("decision"),
                           (again != F.col("logged_decision")).alias("changed"))


def _bin_shares(columns: list[str], edges: dict[str, list[float]]) -> list[Column]:
    """For each column, the share of a group's rows in each bin.

    A value belongs to the lowest edge not below it, and to the last bin above all edges.
    """
    shares = []
    for c in columns:
        place = sum([(F.col(c) > edge).cast("int") for edge in edges[c]], F.lit(0))
        shares.append(F.array(*[F.count_if(place == i) / F.count(F.lit(1)) for i in range(len(edges[c]) + 1)]).alias(c))
    return shares


def _stability_index(actual: str, expected: list[float]) -> Column:
    """Sum of (a - e) ln(a / e) over the bins, each share being at least the smallest."""
    pairs = [(F.greatest(F.col(actual)[i], F.lit(SMALLEST_SHARE)), max(e, SMALLEST_SHARE)) for i, e in enumerate(expected)]
    return sum([(a - F.lit(e)) * F.ln(a / F.lit(e)) for a, e in pairs], F.lit(0.0))


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly population stability index of the forest's scores and inputs against its training rows."""
    train = _split_rows(spark, data_dir, "train")
    model = published_forest(spark, data_dir)
    expected = write_parquet(M.positive_probability(model.transform(train), CORE_FEATURES),
                             job_path(spark, data_dir, "score_drift", "expected"))
    replayed = _replayed(spark, data_dir, "score_drift").where(F.col("reason").isNull())
    columns = ["probability", *CORE_FEATURES]
    edges = quantile_edges(expected, columns)
    shares = expected.agg(F.count(F.lit(1)).alias("n"), *_bin_shares(columns, edges)).first()
    weekly = replayed.groupBy(utc_week("logged_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_requests"), *_bin_shares(columns, edges))
    names = {"probability": "psi_score"} | {c: f"psi_{c}" for c in CORE_FEATURES}
    return weekly.select("week_start", "n_requests", *[
        (_stability_index(c, shares[c]) if shares["n"] else F.lit(None).cast("double")).alias(names[c]) for c in columns])


def decisions_against_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged decisions a month against the good or bad label of the applicants' stored histories."""
    base = job_path(spark, data_dir, "decisions_against_outcomes")
    requests = write_parquet(_latest_documents(spark, data_dir).select(
        F.trunc(utc_day("logged_at"), "month").alias("month"), F.col("logged_decision").alias("decision"),
        F.col("input_data.id").alias("id")), f"{base}/requests")
    labels = history_stats(tables.credit_history(spark, data_dir)).select("id", status_label("modal_status").alias("label"))
    judged = skew_split_join(requests, write_parquet(labels, f"{base}/labels"), "id", "left")

    def count(decided: str, label: int) -> Column:
        return F.count_if((F.col("decision") == decided) & (F.col("label") == label))

    counts = judged.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("label").isNull()).alias("n_unknown"),
        count("Approved", 1).alias("approved_good"), count("Approved", 0).alias("approved_bad"),
        count("Rejected", 1).alias("rejected_good"), count("Rejected", 0).alias("rejected_bad"))
    good = F.try_divide(F.col("approved_good"), F.col("approved_good") + F.col("rejected_good"))
    bad = F.try_divide(F.col("rejected_bad"), F.col("approved_bad") + F.col("rejected_bad"))
    right = F.col("approved_good") + F.col("rejected_bad")
    known = right + F.col("approved_bad") + F.col("rejected_good")
    return counts.select("*", F.try_divide(right, known).alias("accuracy"), ((good + bad) / 2).alias("auc_hard"))


def approval_rate_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate of logged decisions by full years of the applicant's stored history."""
    base = job_path(spark, data_dir, "approval_by_history")
    requests = write_parquet(_latest_documents(spark, data_dir).select(
        F.col("logged_decision").alias("decision"), F.col("input_data.id").alias("id")), f"{base}/requests")
    spans = history_stats(tables.credit_history(spark, data_dir)).select(
        "id", F.floor(F.col("credit_history_length") / 12).cast("int").alias("history_years"))
    joined = skew_split_join(requests, write_parquet(spans, f"{base}/spans"), "id", "left")
    return joined.groupBy("history_years").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("decision") == "Approved").alias("n_approved"),
    ).withColumn("approval_rate", F.col("n_approved") / F.col("n_requests"))


def _stored_outcomes(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    labels = history_stats(tables.credit_history(spark, data_dir)).select("id", status_label("modal_status").alias("label"))
    return write_parquet(labels.where(F.col("label").isNotNull()), path)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the forest's probabilities for logged requests come true, per tenth of probability.

    Applicants whose labels trained the forest are counted apart from the rest.
    """
    base = job_path(spark, data_dir, "score_calibration")
    requests = _replayed(spark, data_dir, "score_calibration").where(F.col("reason").isNull()).select("id", "probability")
    known = _stored_outcomes(spark, data_dir, f"{base}/outcomes")
    train = _split_rows(spark, data_dir, "train").select("id", F.lit(True).alias("in_training"))
    facts = write_parquet(known.join(train, "id", "left"), f"{base}/facts")
    judged = skew_split_join(requests, facts, "id")
    return judged.groupBy(
        F.coalesce("in_training", F.lit(False)).alias("in_training"),
        F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int").alias("band"),
    ).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("label") == 1).alias("n_good"),
        F.avg("probability").alias("mean_probability"),
    ).withColumn("good_share", F.col("n_good") / F.col("n_requests")).withColumn(
        "gap", F.col("mean_probability") - F.col("good_share"))


def _split_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """The training or test rows of the published forest, with unscaled features."""
    return split_by_hash(modelling_rows(spark, data_dir), "id", 0.7).where(F.col("split") == split)


def _scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = published_forest(spark, data_dir).transform(_split_rows(spark, data_dir, "test"))
    return M.positive_probability(scored, ["id", "label"])


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals and bad payers among the test applicants at each threshold from 0 to 100 percent."""
    cutoffs = [F.lit(i) / 100 for i in range(101)]
    # how many of the thresholds a probability exceeds: applicants become 102 counts at most
    passed = sum([(F.col("probability") > c).cast("int") for c in cutoffs], F.lit(0))
    counts = _scored_test_rows(spark, data_dir).groupBy(passed.alias("passed"), "label").agg(F.count(F.lit(1)).alias("n"))
    levels = spark.range(101).select(F.col("id").cast("int").alias("cutoff_pct"))
    approved = F.col("passed") > F.col("cutoff_pct")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return levels.join(F.broadcast(counts), F.lit(True), "left").groupBy("cutoff_pct").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_applicants"), total(approved).alias("n_approved"),
        total(approved & (F.col("label") == 0)).alias("n_bad_approved"),
        total(~approved & (F.col("label") == 1)).alias("n_good_rejected"),
    ).withColumn("approval_rate", F.try_divide("n_approved", "n_applicants")).withColumn(
        "bad_rate", F.try_divide("n_bad_approved", "n_approved"))


def fair_lending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the forest approves good and bad payers of each gender, family status and age group."""
    people = deduplicated_applications(spark, data_dir).select(
        "id", "code_gender", "name_family_status",
        (F.floor(days_to_years("days_birth") / 10) * 10).cast("int").cast("string").alias("age_group"))
    rows = _scored_test_rows(spark, data_dir).join(people, "id")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in people.columns[1:]]))
    approved = F.col("probability") > 0.5
    good, bad = F.col("label") == 1, F.col("label") == 0
    return rows.select("label", "probability", values.alias("v")).groupBy("v.attribute", "v.value").agg(
        F.count_if(good).alias("n_good"), F.count_if(bad).alias("n_bad"),
        F.avg(approved.cast("double")).alias("approval_rate"),
        F.avg(F.when(good, approved.cast("double"))).alias("good_approval_rate"),
        F.avg(F.when(bad, approved.cast("double"))).alias("bad_approval_rate"))


def decisions_with_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged decisions that change once the applicant's stored history is taken into account."""
    job = "decisions_with_stored_history"
    spans = history_stats(tables.credit_history(spark, data_dir)).where(F.col("credit_history_length").isNotNull())
    stored = write_parquet(spans.select("id", "credit_history_length", "recent_activity"), job_path(spark, data_dir, job, "spans"))
    requests = _replayed(spark, data_dir, job).where(F.col("reason").isNull()).select(
        "request_id", "id", *CORE_FEATURES[:4], F.col("probability").alias("request_probability"))
    rows = skew_split_join(requests, stored, "id")
    kept = ["request_id", "id", "credit_history_length", "recent_activity", "request_probability"]
    again = M.positive_probability(published_forest(spark, data_dir).transform(rows), kept).withColumnRenamed(
        "probability", "history_probability")
    choices = [F.when(F.col(f"{c}_probability") > 0.5, "Approved").otherwise("Rejected") for c in ("request", "history")]
    return again.select(*kept, "history_probability", choices[0].alias("request_decision"),
                        choices[1].alias("history_decision"), (choices[0] != choices[1]).alias("changed"))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request that the forest rejects, the feature whose typical value would help most."""
    job = "rejection_reasons"
    train = write_parquet(_split_rows(spark, data_dir, "train").select(*CORE_FEATURES), job_path(spark, data_dir, job, "train"))
    typical = {c: edges[0] for c, edges in quantile_edges(train, CORE_FEATURES, parts=2).items() if edges}
    rejected = _replayed(spark, data_dir, job).where(F.col("reason").isNull() & (F.col("probability") <= 0.5)).select(
        "request_id", F.col("probability").alias("before"), *CORE_FEATURES)
    # one row per feature, in which that feature alone is typical
    trial = rejected.withColumn("trial", F.explode(F.array(*[F.lit(i) for i in range(len(CORE_FEATURES))])))
    for i, c in enumerate(CORE_FEATURES):
        trial = trial.withColumn(c, F.when(F.col("trial") == i, F.lit(typical.get(c))).otherwise(F.col(c)).cast("double"))
    scored = M.positive_probability(published_forest(spark, data_dir).transform(trial), ["request_id", "before", "trial"])
    best = scored.groupBy("request_id").agg(F.first("before").alias("probability"), F.max(F.struct(
        (F.col("probability") - F.col("before")).alias("gain"), (-F.col("trial")).alias("first"), "probability")).alias("b"))
    helps = F.col("b.gain") > 0
    names = F.array(*[F.lit(c) for c in CORE_FEATURES])
    return best.select("request_id", "probability", F.when(helps, F.get(names, -F.col("b.first"))).alias("main_reason"),
                       F.when(helps, F.col("b.gain")).alias("gain"), (helps & (F.col("b.probability") > 0.5)).alias("would_approve"))


# Reference SQL (DuckDB) for the two reports that need no model.

_LATEST_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC, log_id DESC) AS rn
               FROM decision_log) WHERE rn = 1
"""

DECISIONS_AGAINST_OUTCOMES_SQL = f"""
WITH j AS (
  SELECT CAST(date_trunc('month', logged_at) AS DATE) AS month, prediction = 'Approved' AS ok,
         CASE WHEN modal_status = 'C' THEN 1 WHEN modal_status IN ('0', '1', '2', '3', '4', '5') THEN 0 END AS label
  FROM ({_LATEST_SQL}) d LEFT JOIN ({MODAL_STATUS_SQL}) m ON m.id = d.input_data.id),
c AS (
  SELECT month, count(*) AS n_requests, count(*) FILTER (label IS NULL) AS n_unknown,
         count(*) FILTER (ok AND label = 1) AS approved_good, count(*) FILTER (ok AND label = 0) AS approved_bad,
         count(*) FILTER (NOT ok AND label = 1) AS rejected_good, count(*) FILTER (NOT ok AND label = 0) AS rejected_bad
  FROM j GROUP BY 1)
SELECT *, (approved_good + rejected_bad) / nullif(approved_good + approved_bad + rejected_good + rejected_bad, 0) AS accuracy,
       (approved_good / nullif(approved_good + rejected_good, 0)
        + rejected_bad / nullif(approved_bad + rejected_bad, 0)) / 2 AS auc_hard
FROM c
"""

APPROVAL_RATE_BY_HISTORY_LENGTH_SQL = f"""
SELECT CAST(floor(credit_history_length / 12) AS INTEGER) AS history_years, count(*) AS n_requests,
       count(*) FILTER (prediction = 'Approved') AS n_approved,
       count(*) FILTER (prediction = 'Approved') / count(*) AS approval_rate
FROM ({_LATEST_SQL}) d LEFT JOIN ({HISTORY_SUMMARY_SQL}) h ON h.id = d.input_data.id GROUP BY 1
"""
