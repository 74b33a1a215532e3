"""Files written and read back: CSV without loss, and one JSON file per request."""

from __future__ import annotations

import json
import os
from loanlytics.plans.training import published_forest
from loanlytics.sources.sinks import write_csv
from loanlytics.sources.tables import read_csv

# Text made up for the test, with all that CSV readers tend to change.
ODD_TEXT = [None, "", " ", " both ends ", "a,b", 'say "hi"', '"', '""', "back\\slash", "\\", '\\"', "line\nbreak", "\r", "a\r\nb",
            "\t", "null", "NULL", "\\N", "é \U0001F600", "#comment", "'", "\n", ",", "0", "a\x00b", "'x", "﻿"]


def test_csv_gives_every_value_back(spark, tmp_path):
    rows = [(i, a, b, x) for i, a in enumerate(ODD_TEXT) for b, x in (("end", 0.1), (a, None), (None, 1e300))]
    schema = "id bigint, a string, b string, x double"
    table = spark.createDataFrame(rows, schema)
    write_csv(table.repartition(3), str(tmp_path / "export"))
    found = read_csv(spark, str(tmp_path / "export"), table.schema)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))
