"""Readers and writers: CSV under a declared schema, request files, JSON Lines export."""

from __future__ import annotations

import json
import os
from loanlytics.plans import scoring as SC
from loanlytics.schemas import APPLICATION_SCHEMA
from loanlytics.sources import tables
from loanlytics.sources.workspace import job_path


def test_csv_round_trip_keeps_values(spark, small_dir, tmp_path):
    apps = tables.applications(spark, small_dir)
    path = str(tmp_path / "apps_csv")
    apps.write.option("header", True).csv(path)
    back = tables.read_csv(spark, path, APPLICATION_SCHEMA)
    assert back.schema == APPLICATION_SCHEMA
    assert sorted(back.collect(), key=str) == sorted(apps.collect(), key=str)


def test_json_lines_export_keeps_nulls(spark, small_dir):
    records = {r.id: json.loads(r.record) for r in SC.export_json_records(spark, small_dir).collect()}
    folder = job_path(spark, small_dir, "export_json")
    lines = []
    for name in os.listdir(folder):
        if name.endswith(".json"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines += [json.loads(line) for line in fh if line.strip()]
    assert len(lines) == len(records)
    for doc in lines:
        assert set(doc) == {"id", "label", "income_per_fam_member", "amt_income_total", "years_employed", "age",
                            "credit_history_length", "recent_activity"}
        assert doc == records[doc["id"]]
