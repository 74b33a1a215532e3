"""Replays of the decision log, drift of scores, and logged decisions against stored histories."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from frames import assert_same
from loanlytics.plans import service_review as SR
from loanlytics.plans.training import published_forest, split_train_test
from loanlytics.plans.applicant_tables import modelling_rows
from loanlytics.schemas import CORE_FEATURES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (SR.decisions_against_outcomes, SR.DECISIONS_AGAINST_OUTCOMES_SQL),
    (SR.approval_rate_by_history_length, SR.APPROVAL_RATE_BY_HISTORY_LENGTH_SQL),
], ids=["outcomes", "history_length"])
def test_matches_reference(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_drift_equals_a_plain_index(spark, small_dir):
    found = {r.week_start: r for r in SR.score_distribution_drift(spark, small_dir).collect()}
    train = modelling_rows(spark, small_dir).join(
        split_train_test(spark, small_dir).where("split = 'train'"), "id")
    scored = SR.M.positive_probability(published_forest(spark, small_dir).transform(train), CORE_FEATURES).toPandas()
    replayed = SR._replayed(spark, small_dir, "replay_decision_log").where("reason is null").withColumn(
        "week", SR.utc_week("logged_at")).toPandas()
    assert set(found) == set(replayed["week"]) and all(day.weekday() == 0 for day in found)
    for week, rows in replayed.groupby("week"):
        assert found[week].n_requests == len(rows)
        for column in ["probability", *CORE_FEATURES]:
            expected = np.sort(scored[column].to_numpy(dtype=float))
            edges = sorted({expected[-(-k * len(expected) // 10) - 1] for k in range(1, 10)})
            bins = [np.bincount(np.searchsorted(edges, x, side="left"), minlength=len(edges) + 1) / len(x)
                    for x in (rows[column].to_numpy(dtype=float), expected)]
            a, e = np.maximum(bins, 0.0001)
            name = "psi_score" if column == "probability" else f"psi_{column}"
            assert found[week][name] == pytest.approx(((a - e) * np.log(a / e)).sum(), abs=1e-9)


def test_replay_decides_each_valid_request_once(spark, small_dir):
    rows = SR.replay_decision_log(spark, small_dir).collect()
    log = spark.read.parquet(f"{small_dir}/decision_log.parquet")
    assert len(rows) == log.select("request_id").distinct().count()
    for r in rows:
        if r.reason is None:
            assert r.decision == ("Approved" if r.probability > 0.5 else "Rejected")
            assert r.changed == (r.decision != r.logged_decision)
        else:
            assert (r.probability, r.decision, r.changed) == (None, None, None)


def test_dates_do_not_follow_the_session_time_zone(spark):
    late = spark.createDataFrame([(1,)], "id int").select(F.timestamp_seconds(F.lit(1772407800)).alias("t"))  # 23:30 UTC, a Sunday
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = late.select(SR.utc_day("t").cast("string"), SR.utc_week("t").cast("string")).first()
            assert tuple(row) == ("2026-03-01", "2026-02-23")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.fixture(scope="module")
def replayed(spark, small_dir):
    return {r.request_id: r for r in SR._replayed(spark, small_dir, "replay_decision_log").where("reason is null").collect()}


@pytest.fixture(scope="module")
def outcomes(small_dir):
    from loanlytics.plans.applicant_tables import HISTORY_SUMMARY_SQL, MODAL_STATUS_SQL

    con = duck(small_dir)
    good = dict(con.sql(f"SELECT id, modal_status FROM ({MODAL_STATUS_SQL})").fetchall())
    spans = {i: tuple(rest) for i, *rest in con.sql(
        f"SELECT id, credit_history_length, recent_activity FROM ({HISTORY_SUMMARY_SQL})").fetchall()}
    return {i: int(s == "C") for i, s in good.items() if s in "C012345"}, spans


def test_calibration_counts_every_request_with_an_outcome(spark, small_dir, replayed, outcomes):
    train = {r.id for r in split_train_test(spark, small_dir).where("split = 'train'").collect()}
    expected = {}
    for r in replayed.values():
        if r.id in outcomes[0]:
            cell = expected.setdefault((r.id in train, min(int(r.probability * 10), 9)), [])
            cell.append((r.probability, outcomes[0][r.id]))
    found = {(r.in_training, r.band): r for r in SR.score_calibration(spark, small_dir).collect()}
    assert found.keys() == expected.keys()
    for key, rows in expected.items():
        p, good = np.array(rows).T
        r = found[key]
        assert (r.n_requests, r.n_good) == (len(rows), good.sum())
        assert (r.mean_probability, r.good_share, r.gap) == pytest.approx((p.mean(), good.mean(), p.mean() - good.mean()))


def test_cutoffs_and_fair_lending_count_the_test_applicants(spark, small_dir):
    scored = SR._scored_test_rows(spark, small_dir).toPandas()
    found = {r.cutoff_pct: r for r in SR.approval_cutoffs(spark, small_dir).collect()}
    assert sorted(found) == list(range(101))
    for pct, r in found.items():
        ok = scored.probability > pct / 100
        assert r[1:5] == (len(scored), ok.sum(), (ok & (scored.label == 0)).sum(), (~ok & (scored.label == 1)).sum())
        assert r.bad_rate == (pytest.approx(r.n_bad_approved / r.n_approved) if r.n_approved else None)
    people = SR.deduplicated_applications(spark, small_dir).toPandas()
    rows = scored.merge(people, on="id")
    rows["age_group"] = (rows.days_birth.abs() / 365 // 10 * 10).astype(int).astype(str)
    report = {(r.attribute, r.value): r for r in SR.fair_lending_report(spark, small_dir).collect()}
    for name in ("code_gender", "name_family_status", "age_group"):
        groups = dict(list(rows.groupby(name)))
        assert {v for a, v in report if a == name} == set(groups)
        for value, part in groups.items():
            r, ok = report[name, value], part.probability > 0.5
            assert (r.n_good, r.n_bad) == ((part.label == 1).sum(), (part.label == 0).sum())
            assert r.approval_rate == pytest.approx(ok.mean())
            assert r.good_approval_rate == (pytest.approx(ok[part.label == 1].mean()) if r.n_good else None)


def test_stored_history_is_what_changes_a_decision(spark, small_dir, replayed, outcomes):
    found = {r.request_id: r for r in SR.decisions_with_stored_history(spark, small_dir).collect()}
    assert found.keys() == {k for k, r in replayed.items() if outcomes[1].get(r.id, (None,))[0] is not None}
    for k, r in found.items():
        assert (r.credit_history_length, r.recent_activity) == outcomes[1][r.id]
        assert r.request_probability == replayed[k].probability
        if (r.credit_history_length, r.recent_activity) == (0, replayed[k].recent_activity):
            assert r.history_probability == r.request_probability
        assert r.changed == ((r.request_probability > 0.5) != (r.history_probability > 0.5))


def test_reasons_name_the_feature_that_would_help_most(spark, small_dir, replayed):
    found = {r.request_id: r for r in SR.rejection_reasons(spark, small_dir).collect()}
    assert found.keys() == {k for k, r in replayed.items() if r.probability <= 0.5}
    train = SR._split_rows(spark, small_dir, "train").toPandas()
    typical = [float(np.sort(train[c])[-(-len(train) // 2) - 1]) for c in CORE_FEATURES]
    some = sorted(found)[:40]
    trials = [(k, i, *[typical[j] if i == j else float(replayed[k][c]) for j, c in enumerate(CORE_FEATURES)])
              for k in some for i in range(6)]
    schema = "k bigint, i int, " + ", ".join(f"{c} double" for c in CORE_FEATURES)
    scored = {(r.k, r.i): r.probability for r in SR.M.positive_probability(
        published_forest(spark, small_dir).transform(spark.createDataFrame(trials, schema)), ["k", "i"]).collect()}
    for k in some:
        gains = [scored[k, i] - replayed[k].probability for i in range(6)]
        best = max(range(6), key=lambda i: (gains[i], -i))
        expected = (CORE_FEATURES[best], gains[best], scored[k, best] > 0.5) if gains[best] > 0 else (None, None, False)
        assert tuple(found[k])[2:] == expected
