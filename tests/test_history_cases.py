"""Hand-made history cases and generated histories against a brute-force summary."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlytics.functions import status_label
from loanlytics.operators.history import history_stats

# Made-up histories, written as (month, status) in file order, with the expected
# label by modal status, label by newest-month status, span and recency.
CASES = {
    1: ([(0, "C"), (-1, "C"), (-2, "0")], 1, 1, 2, 1),
    2: ([(0, "C"), (-1, "0"), (-2, "0")], 0, 1, 2, 1),
    3: ([(-4, "C"), (-5, "0")], 0, 1, 1, 1),
    4: ([(-5, "X"), (-6, "C")], 1, None, 1, 0),
    5: ([(0, "C"), (-1, "X"), (-2, "X")], None, 1, 2, 1),
    6: ([(-6, "5")], 0, 0, 0, 0),
    7: ([(0, "1"), (-1, "2"), (-2, "3"), (-3, "C"), (-30, "C")], 1, 0, 30, 1),
    8: ([(0, "Z")], None, None, 0, 1),
    9: ([(None, "C")], 1, 1, None, 0),
    10: ([(0, None), (-1, "C")], 1, None, 1, 1),
}


def _labels(spark, rows):
    credit = spark.createDataFrame(rows, "id long, months_balance int, status string")
    stats = history_stats(credit).select(
        "id", status_label("modal_status").alias("lm"), status_label("first_status").alias("lf"),
        "credit_history_length", "recent_activity", "modal_status", "first_status", "n_rows", "n_months")
    return {r.id: r for r in stats.collect()}


def test_hand_made_cases(spark):
    rows = [(i, m, s) for i, (hist, *_rest) in CASES.items() for m, s in hist]
    got = _labels(spark, rows)
    for i, (_hist, mode_label, first_label, span, recent) in CASES.items():
        r = got[i]
        # An X status yields no label: the applicant is dropped from that label's table.
        assert r.lm == mode_label, (i, r)
        assert r.lf == first_label, (i, r)
        assert r.credit_history_length == span, (i, r)
        assert r.recent_activity == recent, (i, r)


def _brute(rows):
    """Summary of one id's (month, status) rows computed directly."""
    statuses = [s for _, s in rows if s is not None]
    votes = Counter(statuses)
    modal = min(votes, key=lambda s: (-votes[s], s)) if votes else None
    months = [m for m, _ in rows if m is not None]
    if months:
        newest = max(months)
        in_month = [s for m, s in rows if m == newest]
    else:
        in_month = [s for _, s in rows]
    present = [s for s in in_month if s is not None]
    first = min(present) if present else None
    return {
        "n_rows": len(rows),
        "modal_status": modal,
        "first_status": first,
        "n_months": len(set(months)),
        "span": (max(months) - min(months)) if months else None,
        "recent": 1 if any(m >= -4 for m in months) else 0,
    }


histories = st.dictionaries(
    st.integers(min_value=1, max_value=6),
    st.lists(
        st.tuples(st.one_of(st.none(), st.integers(min_value=-8, max_value=0)),
                  st.one_of(st.none(), st.sampled_from(["0", "1", "5", "C", "X", "c", " C"]))),
        min_size=1, max_size=12),
    min_size=1, max_size=5)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_history_stats_match_brute_force(spark, data):
    rows = [(i, m, s) for i, hist in data.items() for m, s in hist]
    got = _labels(spark, rows)
    assert set(got) == set(data)
    for i, hist in data.items():
        want = _brute(hist)
        r = got[i]
        assert r.n_rows == want["n_rows"]
        assert r.modal_status == want["modal_status"]
        assert r.first_status == want["first_status"]
        assert r.n_months == want["n_months"]
        assert r.credit_history_length == want["span"]
        assert r.recent_activity == want["recent"]


def test_hot_id_matches_a_cold_copy(spark):
    # A made-up id holding most rows, each month repeated many times, against one copy of its months.
    hot = [(1, -(k % 7), "C" if k % 3 else "0") for k in range(3000)]
    cold = [(2, -(k % 7), "C" if k % 3 else "0") for k in range(21)]
    got = _labels(spark, hot + cold)
    for field in ("modal_status", "first_status", "n_months", "credit_history_length", "recent_activity"):
        assert getattr(got[1], field) == getattr(got[2], field)
    assert got[1].n_rows == 3000


def test_label_expression_handles_odd_codes(spark):
    df = spark.createDataFrame([("0",), ("5",), ("C",), ("c",), ("X",), (None,), (" C",)], "s string")
    assert [r.l for r in df.select(status_label(F.col("s")).alias("l")).collect()] == [0, 0, 1, None, None, None, None]


def test_distinct_months_are_counted_from_sets(spark):
    months = [-2147483648, -65, -64, -64, -63, -1, 0, 63, 64, 2147483647, None]
    credit = spark.createDataFrame([(1, m, "0") for m in months] + [(2, None, "C")], "id long, months_balance int, status string")
    counted = history_stats(credit).select("id", "n_months")
    assert {r.id: r.n_months for r in counted.collect()} == {1: 9, 2: 0}
    # nothing is grouped by single months, of which a long history has many
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", counted._jdf.queryExecution().executedPlan().toString())
    assert keys and not [k for k in keys if re.search(r"(^|, )months_balance#", k)]
