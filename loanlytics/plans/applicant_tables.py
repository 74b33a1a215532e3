"""Jobs that build the applicant and history tables from the raw inputs.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that publish a table write it under the session's shared
checkpoint folder and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlytics.operators import applicants as A
from loanlytics.operators import history as H
from loanlytics.sources import tables
from loanlytics.sources.sinks import write_parquet
from loanlytics.sources.workspace import job_path


def deduplicated_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """application_record reduced to one repeatable row per applicant id."""
    return A.dedupe_applications(tables.applications(spark, data_dir))


def modal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent repayment status per applicant."""
    return H.modal_status(tables.credit_history(spark, data_dir))


def first_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each applicant's newest history month."""
    return H.first_status(tables.credit_history(spark, data_dir))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, recency and counts of each applicant's history."""
    return H.history_summary(tables.credit_history(spark, data_dir))


def labelled_applicants_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled applicants as a plan (not written)."""
    return A.labelled_applicants(
        deduplicated_applications(spark, data_dir), tables.credit_history(spark, data_dir)
    )


def labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and six core features per applicant with a usable history, published as Parquet."""
    path = job_path(spark, data_dir, "labelled_applicants")
    return write_parquet(labelled_applicants_plan(spark, data_dir), path)


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants with a label and all six features present."""
    return A.modelling_rows(labelled_applicants_plan(spark, data_dir))


def labelled_applicant_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant repeated for every history row, labelled by its newest status.

    The per-applicant labels are written once, then joined to the month rows.
    """
    credit = tables.credit_history(spark, data_dir)
    labels = write_parquet(A.newest_status_labels(deduplicated_applications(spark, data_dir), credit),
                           job_path(spark, data_dir, "labelled_months", "labels"))
    return A.labelled_applicant_months(credit, labels)


def applicant_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, years employed, per-member income and employment-to-age ratio per applicant."""
    return A.applicant_derived_columns(deduplicated_applications(spark, data_dir))


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids present in only one of the applications and the history."""
    return A.unmatched_ids(tables.applications(spark, data_dir), tables.credit_history(spark, data_dir))


def conflicting_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose application rows disagree, with the differing columns."""
    return A.conflicting_applications(tables.applications(spark, data_dir))


def label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal-status label against newest-month label, per applicant with history."""
    return A.label_rule_agreement(
        deduplicated_applications(spark, data_dir), tables.credit_history(spark, data_dir)
    )


def fill_missing_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation per applicant with missing values filled as Unknown."""
    return A.fill_missing_occupation(deduplicated_applications(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each job above returns; the tests compare the jobs with it.

_ATTRIBUTE_ORDER = ", ".join(f"{c} NULLS FIRST" for c in A.ATTRIBUTES)

DEDUPLICATED_APPLICATIONS_SQL = f"""
SELECT {", ".join(["id"] + A.ATTRIBUTES)}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ATTRIBUTE_ORDER}) AS rn
      FROM application_record)
WHERE rn = 1
"""

MODAL_STATUS_SQL = """
SELECT id, status AS modal_status, CAST(n_rows AS BIGINT) AS n_rows
FROM (SELECT id, status, sum(count(*)) OVER (PARTITION BY id) AS n_rows,
             row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, status) AS rn
      FROM credit_record WHERE status IS NOT NULL GROUP BY id, status)
WHERE rn = 1
"""

FIRST_STATUS_SQL = """
SELECT id, first_status
FROM (SELECT id, status AS first_status,
             row_number() OVER (PARTITION BY id ORDER BY months_balance DESC NULLS LAST,
                                                         status ASC NULLS LAST) AS rn
      FROM credit_record)
WHERE rn = 1
"""

HISTORY_SUMMARY_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT months_balance) AS n_months,
       min(months_balance) AS first_month, max(months_balance) AS last_month,
       max(months_balance) - min(months_balance) AS credit_history_length,
       CAST(max(CASE WHEN months_balance >= -4 THEN 1 ELSE 0 END) AS INTEGER) AS recent_activity
FROM credit_record GROUP BY id
"""

LABELLED_APPLICANTS_SQL = f"""
WITH d AS ({DEDUPLICATED_APPLICATIONS_SQL}), m AS ({MODAL_STATUS_SQL}), h AS ({HISTORY_SUMMARY_SQL})
SELECT d.id,
       CAST(CASE WHEN m.modal_status IN ('0', '1', '2', '3', '4', '5') THEN 0
                 WHEN m.modal_status = 'C' THEN 1 END AS INTEGER) AS label,
       CASE WHEN d.cnt_fam_members <> 0 THEN d.amt_income_total / d.cnt_fam_members END
           AS income_per_fam_member,
       d.amt_income_total,
       abs(d.days_employed) / 365.0 AS years_employed,
       abs(d.days_birth) / 365.0 AS age,
       h.credit_history_length, h.recent_activity
FROM d JOIN m ON m.id = d.id JOIN h ON h.id = d.id
WHERE m.modal_status <> 'X'
"""

MODELLING_ROWS_SQL = f"""
SELECT * FROM ({LABELLED_APPLICANTS_SQL})
WHERE label IS NOT NULL AND income_per_fam_member IS NOT NULL AND amt_income_total IS NOT NULL
  AND years_employed IS NOT NULL AND age IS NOT NULL AND credit_history_length IS NOT NULL
  AND recent_activity IS NOT NULL
"""

LABELLED_APPLICANT_MONTHS_SQL = f"""
WITH d AS ({DEDUPLICATED_APPLICATIONS_SQL}), f AS ({FIRST_STATUS_SQL})
SELECT c.id, c.months_balance, c.status, f.first_status,
       CAST(CASE WHEN f.first_status IN ('0', '1', '2', '3', '4', '5') THEN 0
                 WHEN f.first_status = 'C' THEN 1 END AS INTEGER) AS label
FROM credit_record c JOIN f ON f.id = c.id JOIN d ON d.id = c.id
WHERE f.first_status IS NOT NULL AND f.first_status <> 'X'
"""

APPLICANT_DERIVED_COLUMNS_SQL = f"""
SELECT id, abs(days_birth) / 365.0 AS age, abs(days_employed) / 365.0 AS years_employed,
       CASE WHEN cnt_fam_members <> 0 THEN amt_income_total / cnt_fam_members END AS income_per_fam_member,
       CASE WHEN days_birth <> 0 THEN (abs(days_employed) / 365.0) / (abs(days_birth) / 365.0) END
           AS employed_to_age_ratio
FROM ({DEDUPLICATED_APPLICATIONS_SQL})
"""

UNMATCHED_IDS_SQL = """
SELECT id, CASE WHEN a THEN 'application_only' ELSE 'history_only' END AS side
FROM (SELECT coalesce(a.id, h.id) AS id, a.id IS NOT NULL AS a, h.id IS NOT NULL AS h
      FROM (SELECT DISTINCT id FROM application_record) a
      FULL OUTER JOIN (SELECT DISTINCT id FROM credit_record) h ON a.id = h.id)
WHERE a <> h
"""

LABEL_RULE_AGREEMENT_SQL = f"""
WITH d AS ({DEDUPLICATED_APPLICATIONS_SQL}), m AS ({MODAL_STATUS_SQL}), f AS ({FIRST_STATUS_SQL}),
lab AS (
  SELECT d.id, m.modal_status, f.first_status,
         CAST(CASE WHEN m.modal_status IN ('0', '1', '2', '3', '4', '5') THEN 0
                   WHEN m.modal_status = 'C' THEN 1 END AS INTEGER) AS label_mode,
         CAST(CASE WHEN f.first_status IN ('0', '1', '2', '3', '4', '5') THEN 0
                   WHEN f.first_status = 'C' THEN 1 END AS INTEGER) AS label_first
  FROM d JOIN f ON f.id = d.id LEFT JOIN m ON m.id = d.id)
SELECT *, CASE WHEN label_mode IS NOT NULL AND label_first IS NOT NULL THEN label_mode = label_first END AS agree
FROM lab
"""

FILL_MISSING_OCCUPATION_SQL = f"""
SELECT id, coalesce(occupation_type, 'Unknown') AS occupation_type FROM ({DEDUPLICATED_APPLICATIONS_SQL})
"""
