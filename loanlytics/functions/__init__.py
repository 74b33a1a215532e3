"""Column-level functions: labels, ratios, repeatable hashes, decisions."""

from loanlytics.functions.columns import (
    days_to_years,
    decision,
    income_per_member,
    keyed_unit_hash,
    month_offset,
    recent_flag,
    safe_ratio,
    status_label,
    unit_hash,
)

__all__ = [
    "days_to_years",
    "decision",
    "income_per_member",
    "keyed_unit_hash",
    "month_offset",
    "recent_flag",
    "safe_ratio",
    "status_label",
    "unit_hash",
]
