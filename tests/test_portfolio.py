"""Roll rates and vintage curves against reference SQL."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck
from frames import assert_same
from loanlytics.plans import portfolio


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (portfolio.vintage_overdue_rates, portfolio.VINTAGE_OVERDUE_RATES_SQL),
    (portfolio.status_roll_rates, portfolio.STATUS_ROLL_RATES_SQL),
    (portfolio.labels_after_corrections, portfolio.LABELS_AFTER_CORRECTIONS_SQL),
], ids=["vintages", "roll_rates", "corrections"])
def test_matches_reference(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_repeated_rows_and_gaps_change_nothing(spark):
    rows = [(1, -3, "0"), (1, -2, "C"), (1, 0, "1"), (2, -1, "X"), (2, 0, "c"), (None, -5, "5"), (None, -4, "5")]
    schema = "id bigint, months_balance int, status string"
    once, twice = spark.createDataFrame(rows, schema), spark.createDataFrame(rows * 2 + [(3, None, "1"), (1, -9, None)], schema)
    moves = {(r.from_status, r.to_status): r.n for r in portfolio.H.status_roll_rates(twice).collect()}
    assert moves == {("0", "C"): 1, ("X", "c"): 1, ("5", "5"): 1}
    repeated = spark.createDataFrame(rows * 2, schema)
    assert sorted(portfolio.H.vintage_overdue_rates(repeated).collect()) == sorted(
        portfolio.H.vintage_overdue_rates(once).collect())


def test_moves_across_month_sets(spark):
    # made-up months on both sides of where one set of 64 months ends and the next begins
    rows = [(1, m, s) for m, s in [(-65, "0"), (-64, "1"), (-1, "1"), (0, "C"), (0, "2"), (63, "X"), (64, "C"), (66, "C")]]
    credit = spark.createDataFrame(rows, "id bigint, months_balance int, status string")
    moves = {(r.from_status, r.to_status): (r.n, r.share) for r in portfolio.H.status_roll_rates(credit).collect()}
    assert moves == {("0", "1"): (1, 1.0), ("1", "2"): (1, 1.0), ("X", "C"): (1, 1.0)}


def test_long_histories_move_as_sets(spark):
    # 64 months of one status are a single row of the grouped history
    credit = spark.createDataFrame([(i, m, "0") for i in (1, 2) for m in range(-64, 0)] * 2,
                                   "id bigint, months_balance int, status string")
    assert portfolio.H.month_sets(credit, "id", "status").count() == 2
    assert [tuple(r) for r in portfolio.H.status_roll_rates(credit).collect()] == [("0", "0", 126, 1.0)]


def test_settled_months_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(portfolio.H, "ROWS_PER_TASK", 10)
    loads = spark.createDataFrame([(i, m, "0", None) for i in range(40) for m in range(10)],
                                  "id bigint, months_balance int, status string, loaded_at timestamp")
    settled = portfolio.H.settled_months(loads)
    assert settled.rdd.getNumPartitions() == 40
    assert settled.count() == 400
