"""Batch views over the decision log: search, counts, latest decisions, relational log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.functions.columns import utc_day
from loanlytics.operators import decisions as D
from loanlytics.sources import tables
from loanlytics.sources.keyed_table import merge_newest
from loanlytics.sources.sinks import write_parquet
from loanlytics.sources.workspace import job_path


def flatten_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational log rows (id, request_id, input JSON, decision, time), written as a table."""
    flat = D.flatten_log(tables.decision_log(spark, data_dir)).where(
        F.col("input_data").isNotNull() & F.col("prediction").isNotNull()
    )
    return write_parquet(flat, job_path(spark, data_dir, "relational_log", "flat"))


def merge_into_relational_log(spark: SparkSession, path: str, documents: DataFrame, replace: bool = False) -> DataFrame:
    """Merges decision documents into the relational log at ``path``, which has one row per request.

    New request ids are inserted and older documents replaced; merging a batch
    again changes nothing. Only the parts of the log that hold the batch's
    requests are written, and the log changes once all are there: if the merge
    fails, or can't read the stored log, the log stays as it is.
    """
    return merge_newest(spark, path, D.current_log_rows(documents), "request_id", ["logged_at", "log_id"], replace=replace)


def upsert_relational_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All decision documents merged into an initially empty relational log."""
    path = job_path(spark, data_dir, "relational_log", "requests")
    return merge_into_relational_log(spark, path, tables.decision_log(spark, data_dir), replace=True)


def search_decision_log(spark: SparkSession, data_dir: str, start: str = "2026-02-01",
                        end: str = "2026-02-08", prediction: str = "Rejected",
                        income_type: str = "Working") -> DataFrame:
    """Decisions of one week with a given outcome and income type; filters reach the scan."""
    log = tables.decision_log(spark, data_dir)
    lo = datetime.fromisoformat(start).replace(tzinfo=timezone.utc)
    hi = datetime.fromisoformat(end).replace(tzinfo=timezone.utc)
    hits = log.where(
        (F.col("logged_at") >= F.lit(lo))
        & (F.col("logged_at") < F.lit(hi))
        & (F.col("prediction") == prediction)
        & (F.col("input_data.name_income_type") == income_type)
    )
    return hits.select(
        "log_id", "request_id", "logged_at",
        F.col("input_data.id").alias("id"),
        F.col("input_data.amt_income_total").alias("amt_income_total"),
        "prediction",
    )


def decision_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and distinct requests per UTC hour and outcome."""
    log = tables.decision_log(spark, data_dir)
    w = F.window("logged_at", "1 hour")
    agg = log.groupBy(w.alias("w"), "prediction").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_distinct("request_id").alias("n_requests")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "prediction", "n_docs", "n_requests",
    )


def latest_decision_per_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decision of each applicant named in the log, with document and request counts."""
    log = tables.decision_log(spark, data_dir).where(F.col("input_data.id").isNotNull())
    latest = D.latest_per_key(
        log, F.col("input_data.id"), "id",
        [F.count(F.lit(1)).alias("n_docs"), F.count_distinct("request_id").alias("n_requests")],
    )
    return latest.select(
        "id", "n_docs", "n_requests",
        F.col("_doc.log_id").alias("log_id"),
        F.col("_doc.logged_at").alias("logged_at"),
        F.col("_doc.prediction").alias("prediction"),
    )


def approval_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approval rate per income type over each request's current decision."""
    latest = D.latest_per_key(tables.decision_log(spark, data_dir), "request_id", "request_id")
    docs = latest.select(
        utc_day("_doc.logged_at").alias("day"),
        F.col("_doc.input_data.name_income_type").alias("name_income_type"),
        F.col("_doc.prediction").alias("prediction"),
    )
    agg = docs.groupBy("day", "name_income_type").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.when(F.col("prediction") == "Approved", 1).otherwise(0)).cast("bigint").alias("n_approved"),
    )
    return agg.withColumn("approval_rate", F.col("n_approved") / F.col("n_requests"))



def decision_retry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests logged more than once, and whether the retries changed the decision.

    One row per request_id with at least two documents: documents, distinct
    decisions, the first and the last decision (by logged_at, ties by
    log_id) and the seconds between the first and the last document. Every
    aggregate is partial, so a request logged many times stays cheap.
    """
    log = tables.decision_log(spark, data_dir)
    order = F.struct("logged_at", "log_id", "prediction")
    agg = log.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_distinct("prediction").alias("n_decisions"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    ).where(F.col("n_docs") >= 2)
    # Whole microseconds first: epoch seconds held as doubles lose microseconds.
    seconds = (F.unix_micros(F.col("_last.logged_at")) - F.unix_micros(F.col("_first.logged_at"))) / F.lit(1e6)
    return agg.select(
        "request_id", "n_docs", "n_decisions",
        F.col("_first.prediction").alias("first_prediction"),
        F.col("_last.prediction").alias("last_prediction"),
        seconds.alias("span_seconds"),
    )


# Reference SQL (DuckDB) for the log views above and for the stream jobs'
# results, which equal these batch computations over the whole table.

SEARCH_DECISION_LOG_SQL = """
SELECT log_id, request_id, logged_at, input_data.id AS id, input_data.amt_income_total AS amt_income_total,
       prediction
FROM decision_log
WHERE logged_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND logged_at < TIMESTAMPTZ '2026-02-08 00:00:00+00'
  AND prediction = 'Rejected' AND input_data.name_income_type = 'Working'
"""

DECISION_COUNTS_HOURLY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, logged_at) + INTERVAL 1 HOUR AS window_end,
       prediction, count(*) AS n_docs, count(DISTINCT request_id) AS n_requests
FROM decision_log GROUP BY 1, 2, 3
"""

DECISION_COUNTS_STREAM_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, logged_at) + INTERVAL 1 HOUR AS window_end,
       prediction, count(*) AS n_docs
FROM decision_log GROUP BY 1, 2, 3
"""

LATEST_DECISION_PER_APPLICANT_SQL = """
SELECT id, n_docs, n_requests, log_id, logged_at, prediction FROM (
  SELECT input_data.id AS id, count(*) OVER w AS n_docs, log_id, logged_at, prediction,
         row_number() OVER (PARTITION BY input_data.id ORDER BY logged_at DESC, log_id DESC) AS rn,
         (SELECT count(DISTINCT request_id) FROM decision_log d2 WHERE d2.input_data.id = d.input_data.id)
             AS n_requests
  FROM decision_log d WHERE input_data.id IS NOT NULL
  WINDOW w AS (PARTITION BY input_data.id))
WHERE rn = 1
"""

_LATEST_PER_REQUEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC, log_id DESC) AS rn
  FROM decision_log)
WHERE rn = 1
"""

APPROVAL_RATE_BY_SEGMENT_SQL = f"""
SELECT CAST(logged_at AS DATE) AS day, input_data.name_income_type AS name_income_type,
       count(*) AS n_requests, count(*) FILTER (prediction = 'Approved') AS n_approved,
       count(*) FILTER (prediction = 'Approved') / count(*) AS approval_rate
FROM ({_LATEST_PER_REQUEST_SQL}) GROUP BY 1, 2
"""

REQUEST_VOLUME_STREAM_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, received_at) + INTERVAL 15 MINUTE AS window_end,
       count(*) AS n_rows, count(DISTINCT request_id) AS n_requests
FROM scoring_requests GROUP BY 1, 2
"""

APPROVAL_RATE_SLIDING_STREAM_SQL = """
WITH w AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, logged_at) - k * INTERVAL 15 MINUTE AS window_start, prediction
  FROM decision_log, range(4) AS r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_docs,
       count(*) FILTER (prediction = 'Approved') AS n_approved,
       count(*) FILTER (prediction = 'Approved') / count(*) AS approval_rate
FROM w GROUP BY 1, 2
"""

DEDUPE_REQUEST_STREAM_SQL = """
SELECT request_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS deliveries, count(DISTINCT body) AS n_bodies,
       arg_min(body, (received_at, body)) AS body
FROM scoring_requests GROUP BY request_id
"""

DECISION_RETRY_CONFLICTS_SQL = """
SELECT request_id, count(*) AS n_docs, count(DISTINCT prediction) AS n_decisions,
       arg_min(prediction, (logged_at, log_id)) AS first_prediction,
       arg_max(prediction, (logged_at, log_id)) AS last_prediction,
       (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS span_seconds
FROM decision_log GROUP BY request_id HAVING count(*) >= 2
"""
