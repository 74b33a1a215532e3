"""Snapshots of earlier months against plain Python, and the law that later months never change them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from loanlytics.operators.history import history_snapshots
from loanlytics.plans import backtest


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshots_match_plain_python(spark, scale):
    credit = spark.read.parquet(f"{data_dir(scale)}/credit_record.parquet").select("id", "months_balance", "status")
    histories = defaultdict(list)
    for i, month, status in credit.collect():
        if month is not None:
            histories[i].append((month, status))
    expected = set()
    for i, rows in histories.items():
        for at in (-24, -12):
            known = [m for m, _ in rows if m <= at]
            votes = Counter(s for m, s in rows if at < m <= at + 12 and s is not None)
            if known:
                best = min(votes, key=lambda s: (-votes[s], s)) if votes else None
                expected.add((i, at, max(known) - min(known), int(max(known) >= at - 4), best))
    assert set(map(tuple, history_snapshots(credit, [-24, -12]).collect())) == expected


def test_months_after_the_cut_off_change_no_feature_or_probability(spark, small_dir, tmp_path):
    credit = spark.read.parquet(f"{small_dir}/credit_record.parquet")
    later = F.col("months_balance") > backtest.TEST_CUT_OFF
    changed = credit.withColumn("status", F.when(later & (F.col("id") % 2 == 0), "C").otherwise(F.col("status")))
    changed.write.parquet(str(tmp_path / "credit_record.parquet"))
    spark.read.parquet(f"{small_dir}/application_record.parquet").write.parquet(str(tmp_path / "application_record.parquet"))
    before = {r.id: r for r in backtest.out_of_time_backtest(spark, small_dir).collect()}
    after = {r.id: r for r in backtest.out_of_time_backtest(spark, str(tmp_path)).collect()}
    both = before.keys() & after.keys()
    assert len(both) > 50 and any(before[i].label != after[i].label for i in both)
    for i in both:
        assert before[i].probability == after[i].probability and before[i].prediction == (before[i].probability > 0.5)
        assert before[i][2:4] == after[i][2:4]
