"""Request parsing and validation, decision-log views and stream results against reference SQL."""

from __future__ import annotations

import json
import os

import pytest

from conftest import duck
from loanlytics.plans import monitoring as MO


def test_flattened_log_keeps_every_field(spark, small_dir):
    flat = {r.id: r for r in MO.flatten_decision_log(spark, small_dir).collect()}
    con = duck(small_dir)
    docs = con.sql("SELECT log_id, to_json(input_data) FROM decision_log").fetchall()
    assert len(flat) == len(docs)
    for log_id, text in docs:
        want = json.loads(text)
        got = json.loads(flat[log_id].input_data)
        assert set(got) == set(want)
        for k, v in want.items():
            assert got[k] == v or (isinstance(v, float) and abs(got[k] - v) < 1e-9)


def test_relational_log_merge_is_idempotent(spark, small_dir, tmp_path):
    from loanlytics.sources import tables

    log = tables.decision_log(spark, small_dir)
    path = str(tmp_path / "log")
    a = log.where("log_id % 2 = 0")
    b = log.where("log_id % 2 = 1")
    MO.merge_into_relational_log(spark, path, b)
    MO.merge_into_relational_log(spark, path, a)
    once = sorted(MO.merge_into_relational_log(spark, path, log).collect())
    again = sorted(MO.merge_into_relational_log(spark, path, log).collect())
    assert once == again
    con = duck(small_dir)
    want = dict(con.sql(
        "SELECT request_id, arg_max(log_id, (logged_at, log_id)) FROM decision_log GROUP BY request_id").fetchall())
    assert {r.request_id: r.log_id for r in once} == want
    upserted = {r.request_id: r.log_id for r in MO.upsert_relational_log(spark, small_dir).collect()}
    assert upserted == want


def test_month_offset_truncates_text_and_numbers(spark):
    from loanlytics.functions import month_offset

    rows = spark.createDataFrame([("-6",), ("-6.7",), ("x",), (None,), ("0",)], "m string").select(
        month_offset("m").alias("v")).collect()
    assert [r.v for r in rows] == [-6, -6, None, None, 0]


def test_unreadable_log_is_never_replaced(spark, small_dir, tmp_path):
    import pytest

    from loanlytics.plans.monitoring import merge_into_relational_log
    from loanlytics.sources import tables
    from loanlytics.sources.workspace import numbered_folders

    log = tables.decision_log(spark, small_dir)
    merge_into_relational_log(spark, str(tmp_path), log)
    for bucket in (tmp_path / "version=1" / "rows").glob("bucket=*"):
        (bucket / "part-damaged.parquet").write_bytes(b"made up: no Parquet file")
    before = sorted((tmp_path / "version=1").rglob("*"))
    with pytest.raises(Exception):
        merge_into_relational_log(spark, str(tmp_path), log.limit(3))
    assert sorted((tmp_path / "version=1").rglob("*")) == before
    assert numbered_folders(spark, str(tmp_path), "version", "places/_SUCCESS") == [1]


def _plan(capsys, df):
    df.explain(True)
    return capsys.readouterr().out
