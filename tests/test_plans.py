"""Plan shape: the skew-safe aggregates stay partial before every shuffle, and filters reach the scan."""

from __future__ import annotations

import contextlib
import io

from loanlytics.plans import applicant_tables as AT
from loanlytics.plans import monitoring as MO


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_history_aggregates_are_combined_before_shuffles(spark, small_dir):
    plan = _plan(AT.labelled_applicants_plan(spark, small_dir))
    # Both the (id, status) cells and the per-id reduction are combined map-side.
    assert plan.count("partial_count(1)") >= 1
    assert "partial_min(struct(" in plan
    assert "Window" not in plan


def test_log_search_pushes_filters_into_the_scan(spark, small_dir):
    plan = _plan(MO.search_decision_log(spark, small_dir))
    assert "PushedFilters: [" in plan
    assert "EqualTo(input_data.name_income_type,Working)" in plan
    assert "EqualTo(prediction,Rejected)" in plan
