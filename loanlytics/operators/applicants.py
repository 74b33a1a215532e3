"""Applicant-level operators: deduplication, derived columns and labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlytics.functions.columns import (
    all_not_null,
    core_feature_columns,
    days_to_years,
    income_per_member,
    is_rated,
    safe_ratio,
    status_label,
)
from loanlytics.operators.history import history_stats
from loanlytics.operators.joins import skew_split_join
from loanlytics.schemas import APPLICATION_COLUMNS, CORE_FEATURES

ATTRIBUTES = APPLICATION_COLUMNS[1:]


def dedupe_applications(apps: DataFrame) -> DataFrame:
    """One row per applicant id, the row that sorts first by the other 17 columns.

    ``min`` over a struct of the columns in table order compares field by
    field, nulls first and strings by code point, so the choice depends only
    on the values, never on file or partition order. It is an ordinary
    aggregate with a map-side partial step: no window, no sort of the table.
    """
    first = apps.groupBy("id").agg(F.min(F.struct(*ATTRIBUTES)).alias("_row"))
    return first.select("id", *[F.col(f"_row.{c}").alias(c) for c in ATTRIBUTES])


def applicant_derived_columns(dedup: DataFrame) -> DataFrame:
    """Age, years employed, per-member income and the employment-to-age ratio."""
    years_employed = days_to_years("days_employed")
    age = days_to_years("days_birth")
    return dedup.select(
        "id",
        age.alias("age"),
        years_employed.alias("years_employed"),
        income_per_member().alias("income_per_fam_member"),
        safe_ratio(years_employed, age).alias("employed_to_age_ratio"),
    )


def labelled_applicants(dedup: DataFrame, credit: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Label and the six core features of every applicant with a usable history.

    The history is aggregated once per id; both inputs of the join then hold
    one row per id and arrive hash-partitioned on it, so the join adds no
    shuffle of its own and no key can be skewed. ``extra`` application
    columns are carried along for reports that need them.
    """
    stats = history_stats(credit).where(is_rated("modal_status"))
    joined = dedup.join(stats, "id", "inner")
    return joined.select(
        "id",
        status_label("modal_status").alias("label"),
        *core_feature_columns(),
        *(extra or []),
    )


def modelling_rows(labelled: DataFrame) -> DataFrame:
    """Labelled applicants with a non-null label and six non-null features."""
    return labelled.where(all_not_null(["label"] + CORE_FEATURES))


def newest_status_labels(dedup: DataFrame, credit: DataFrame) -> DataFrame:
    """One row per deduplicated applicant whose newest status is rated: id, first_status, label."""
    firsts = history_stats(credit).select("id", "first_status").where(is_rated("first_status"))
    return dedup.select("id").join(firsts, "id", "inner").select(
        "id", "first_status", status_label("first_status").alias("label"))


def labelled_applicant_months(credit: DataFrame, labels: DataFrame) -> DataFrame:
    """Applicant repeated for each of its history rows, labelled by its newest status.

    ``labels`` holds one row per labelled id (``newest_status_labels``). One
    id may own a large share of the history, so the month rows are joined
    with a skew-split join: hot ids meet a broadcast of their label rows,
    the rest a shuffle join.
    """
    return skew_split_join(credit, labels, "id").select("id", "months_balance", "status", "first_status", "label")


def label_rule_agreement(dedup: DataFrame, credit: DataFrame) -> DataFrame:
    """Modal-status label against newest-month label per applicant with history."""
    stats = history_stats(credit).select(
        "id",
        F.when(F.col("n_status_rows") > 0, F.col("modal_status")).alias("modal_status"),
        "first_status",
    )
    both = dedup.select("id").join(stats, "id", "inner")
    lm = status_label("modal_status")
    lf = status_label("first_status")
    return both.select(
        "id",
        "modal_status",
        "first_status",
        lm.alias("label_mode"),
        lf.alias("label_first"),
        F.when(lm.isNotNull() & lf.isNotNull(), lm == lf).alias("agree"),
    )


def unmatched_ids(apps: DataFrame, credit: DataFrame) -> DataFrame:
    """Ids found in only one of the applications and the history.

    Both id lists are unioned with a side flag and grouped once, so a
    repeated or hot id collapses in the map-side partial aggregate.
    """
    tagged = apps.select("id", F.lit(1).alias("in_apps"), F.lit(0).alias("in_hist")).unionByName(
        credit.select("id", F.lit(0).alias("in_apps"), F.lit(1).alias("in_hist"))
    )
    sides = tagged.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("in_apps").alias("a"), F.max("in_hist").alias("h")
    )
    return sides.where(F.col("a") + F.col("h") == 1).select(
        "id",
        F.when(F.col("a") == 1, F.lit("application_only")).otherwise(F.lit("history_only")).alias("side"),
    )


def conflicting_applications(apps: DataFrame) -> DataFrame:
    """Ids whose application rows disagree, with the columns that differ.

    Exact repeats are collapsed first (a partial aggregate over all columns);
    the second grouping by id then sees distinct rows only. A column differs
    when its min and max differ, or when some rows hold null and others not.
    """
    distinct_rows = apps.groupBy(*APPLICATION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")]
    for c in ATTRIBUTES:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    per_id = distinct_rows.groupBy("id").agg(*aggs).where(F.col("n_distinct") >= 2)
    flags = []
    for c in ATTRIBUTES:
        differs = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("n_distinct"))
        )
        flags.append(F.when(differs, F.lit(c)))
    return per_id.select(
        "id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_distinct",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("differing_columns"),
    )


def fill_missing_occupation(dedup: DataFrame, value: str = "Unknown") -> DataFrame:
    """Occupation with nulls replaced by a constant; stored values kept exactly."""
    return dedup.select("id", F.coalesce(F.col("occupation_type"), F.lit(value)).alias("occupation_type"))


def applicant_features(dedup: DataFrame, credit: DataFrame) -> DataFrame:
    """Core features of every deduplicated applicant, history joined when present."""
    summary = history_stats(credit).select("id", "credit_history_length", "recent_activity")
    return dedup.join(summary, "id", "left").select("id", *core_feature_columns())
