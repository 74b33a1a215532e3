"""How the repayment histories of whole groups of applicants develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.functions.columns import status_label
from loanlytics.operators import history as H
from loanlytics.sources import tables
from loanlytics.sources.sinks import write_parquet
from loanlytics.sources.workspace import job_path


def vintage_overdue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vintage that has fallen overdue by each month since its start, per band."""
    return H.vintage_overdue_rates(tables.credit_history(spark, data_dir))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often applicants move from each status to each other one in the following month."""
    return H.status_roll_rates(tables.credit_history(spark, data_dir))


def labels_after_corrections(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Applicants' labels by all loaded rows and by the corrected history, in which each month counts once.

    The corrected history is published as a table of one row per id and month,
    at ``output`` for jobs that keep one of their own.
    """
    loads = tables.history_loads(spark, data_dir)
    months = write_parquet(H.settled_months(loads), output or job_path(spark, data_dir, "corrected_history"))
    voted = H.most_frequent_status(loads).withColumnRenamed("status", "voted_status")
    corrected = H.most_frequent_status(months).withColumnRenamed("status", "corrected_status")
    counts = months.groupBy("id").agg(F.count_if(F.col("n_statuses") > 1).alias("n"))
    rows = voted.join(corrected.join(counts, "id"), "id", "left")
    labels = [status_label(c) for c in ("voted_status", "corrected_status")]
    return rows.select("id", F.coalesce("n", F.lit(0)).alias("n_corrected_months"), "voted_status", "corrected_status",
                       labels[0].alias("voted_label"), labels[1].alias("corrected_label"),
                       (~labels[0].eqNullSafe(labels[1])).alias("changed"))


# Reference SQL (DuckDB). It makes a row per id and month, which the jobs above avoid.

VINTAGE_OVERDUE_RATES_SQL = """
WITH rows AS (SELECT * FROM credit_record WHERE months_balance IS NOT NULL),
spans AS (SELECT id, min(months_balance) AS first_month, max(months_balance) - min(months_balance) AS span
          FROM rows GROUP BY id),
bands AS (SELECT CAST(range AS INTEGER) AS band FROM range(6)),
reached AS (
  SELECT r.id, band, min(months_balance) - any_value(first_month) AS reached_at
  FROM rows r JOIN spans USING (id) JOIN bands ON status IN ('0', '1', '2', '3', '4', '5') AND TRY_CAST(status AS INTEGER) >= band
  GROUP BY r.id, band),
grid AS (SELECT id, first_month, band, CAST(unnest(range(span + 1)) AS INTEGER) AS m FROM spans, bands)
SELECT first_month, m AS months_since_start, g.band, count(*) AS n_ids,
       count(*) FILTER (reached_at <= m) AS n_reached, count(*) FILTER (reached_at <= m) / count(*) AS share_reached
FROM grid g LEFT JOIN reached r ON r.id IS NOT DISTINCT FROM g.id AND r.band = g.band GROUP BY 1, 2, 3
"""

STATUS_ROLL_RATES_SQL = """
WITH months AS (SELECT id, months_balance AS m, min(status) AS status FROM credit_record
                WHERE months_balance IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS share
FROM months a JOIN months b ON a.id IS NOT DISTINCT FROM b.id AND b.m = a.m + 1 GROUP BY 1, 2
"""

_LABEL_SQL = "CASE WHEN {0} = 'C' THEN 1 WHEN {0} IN ('0', '1', '2', '3', '4', '5') THEN 0 END"

LABELS_AFTER_CORRECTIONS_SQL = f"""
WITH rows AS (SELECT * FROM history_loads WHERE status IS NOT NULL),
months AS (
  SELECT id, months_balance, count(DISTINCT status) > 1 AS corrected,
         (SELECT min(status) FROM rows s WHERE s.id = r.id AND s.months_balance = r.months_balance
          AND s.loaded_at = max(r.loaded_at)) AS status
  FROM rows r WHERE months_balance IS NOT NULL GROUP BY 1, 2),
voted AS (SELECT id, status, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, status) AS rn FROM rows GROUP BY 1, 2),
settled AS (SELECT id, status, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, status) AS rn FROM months GROUP BY 1, 2),
n AS (SELECT id, count(*) FILTER (corrected) AS n FROM months GROUP BY 1),
j AS (SELECT v.id, coalesce(n, 0) AS n_corrected_months, v.status AS voted_status, s.status AS corrected_status
      FROM voted v LEFT JOIN settled s ON s.id = v.id AND s.rn = 1 LEFT JOIN n ON n.id = v.id WHERE v.rn = 1)
SELECT *, {_LABEL_SQL.format("voted_status")} AS voted_label, {_LABEL_SQL.format("corrected_status")} AS corrected_label,
       voted_label IS DISTINCT FROM corrected_label AS changed
FROM j
"""
