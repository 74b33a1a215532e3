"""Row-level Column expressions shared by training, batch and stream scoring.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same under ANSI mode: divisions use
``try_divide`` and casts use ``try_cast``, so dirty values become null instead
of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlytics.schemas import NO_LOAN_CODE, OVERDUE_CODES, PAID_CODE

DAYS_PER_YEAR = 365.0
RECENT_MONTH = -4


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_label(status: str | Column) -> Column:
    """Good/bad label of a status code: 0 for overdue bands, 1 for paid off, else null."""
    s = col_(status)
    return (
        F.when(s.isin(*OVERDUE_CODES), F.lit(0))
        .when(s == F.lit(PAID_CODE), F.lit(1))
        .otherwise(F.lit(None))
        .cast("int")
    )


def is_rated(status: str | Column) -> Column:
    """True for a non-null status other than the no-loan code."""
    s = col_(status)
    return s.isNotNull() & (s != F.lit(NO_LOAN_CODE))


def days_to_years(days: str | Column) -> Column:
    """Absolute day offset in 365-day years; a positive placeholder is kept as given."""
    return F.abs(col_(days).cast("double")) / F.lit(DAYS_PER_YEAR)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when either is null or the divisor is 0."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def income_per_member(income: str | Column = "amt_income_total",
                      members: str | Column = "cnt_fam_members") -> Column:
    return safe_ratio(income, members)


def recent_flag(month: str | Column, since: int = RECENT_MONTH) -> Column:
    """1 when the month offset is at or after ``since``, else 0 (also for a null month)."""
    return F.when(col_(month) >= F.lit(since), F.lit(1)).otherwise(F.lit(0)).cast("int")


# casts also take Java's own notations, such as 6d or 0x1p3
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def month_offset(text: str | Column) -> Column:
    """Month offset from numeric text or a number, truncated toward zero; other text gives null."""
    value = col_(text).cast("string")
    return F.when(value.rlike(_DECIMAL), value.try_cast("double")).try_cast("int")


def utc_day(time: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def utc_week(time: str | Column) -> Column:
    """The Monday of a timestamp's week in UTC."""
    return F.trunc(utc_day(time), "week")


def decision(prediction: str | Column) -> Column:
    """Decision text of a 0/1 prediction."""
    return F.when(col_(prediction) == F.lit(1.0), F.lit("Approved")).otherwise(F.lit("Rejected"))


def unit_hash(text: str | Column) -> Column:
    """Repeatable pseudo-random number in [0, 1) from a text.

    The first 8 hex digits of ``md5(text)`` read as an unsigned integer and
    divided by 2^32. It depends only on the text, never on partitioning or
    row order, which is what makes splits, samples and folds repeatable.
    """
    head = F.substring(F.md5(col_(text).cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def keyed_unit_hash(seed: str, key: str | Column) -> Column:
    """``unit_hash('<seed>:<key>')`` with the key written in decimal."""
    return unit_hash(F.concat(F.lit(f"{seed}:"), col_(key).cast("string")))


def core_feature_columns(prefix: str = "") -> list[Column]:
    """The six core features of an applicant row that carries history columns."""
    return [
        income_per_member(f"{prefix}amt_income_total", f"{prefix}cnt_fam_members")
        .alias("income_per_fam_member"),
        col_(f"{prefix}amt_income_total").cast("double").alias("amt_income_total"),
        days_to_years(f"{prefix}days_employed").alias("years_employed"),
        days_to_years(f"{prefix}days_birth").alias("age"),
        col_("credit_history_length").cast("int").alias("credit_history_length"),
        col_("recent_activity").cast("int").alias("recent_activity"),
    ]


def all_not_null(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
