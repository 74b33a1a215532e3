"""Applicant and history tables against their reference SQL, at two scales and on the odd tables."""

from __future__ import annotations

import os

import pytest

from conftest import duck
from frames import assert_same
from loanlytics.plans import applicant_tables as P

CASES = [
    (P.deduplicated_applications, P.DEDUPLICATED_APPLICATIONS_SQL),
    (P.modal_status, P.MODAL_STATUS_SQL),
    (P.first_status, P.FIRST_STATUS_SQL),
    (P.history_summary, P.HISTORY_SUMMARY_SQL),
    (P.labelled_applicants, P.LABELLED_APPLICANTS_SQL),
    (P.labelled_applicant_months, P.LABELLED_APPLICANT_MONTHS_SQL),
    (P.applicant_derived_columns, P.APPLICANT_DERIVED_COLUMNS_SQL),
    (P.unmatched_ids, P.UNMATCHED_IDS_SQL),
    (P.label_rule_agreement, P.LABEL_RULE_AGREEMENT_SQL),
    (P.fill_missing_occupation, P.FILL_MISSING_OCCUPATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duck(folder), sql)


CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM application_record),
per AS (SELECT id, count(*) AS n_distinct FROM d GROUP BY id HAVING count(*) >= 2),
cols AS (SELECT id, col, pos FROM per, (VALUES {values}) AS c(col, pos))
SELECT per.id, (SELECT count(*) FROM application_record a WHERE a.id = per.id) AS n_rows, per.n_distinct,
       (SELECT list(col ORDER BY pos) FROM cols WHERE cols.id = per.id AND
          (SELECT count(DISTINCT coalesce(CAST(to_json(row_to_json_col) AS VARCHAR), 'null'))
           FROM (SELECT CASE cols.col {cases} END AS row_to_json_col FROM d WHERE d.id = per.id)) > 1
       ) AS differing_columns
FROM per
"""


def test_conflicting_applications(spark, small_dir):
    from loanlytics.schemas import APPLICATION_COLUMNS

    attrs = APPLICATION_COLUMNS[1:]
    values = ", ".join(f"('{c}', {i})" for i, c in enumerate(attrs))
    cases = " ".join(f"WHEN '{c}' THEN to_json({c})" for c in attrs)
    sql = CONFLICTS_SQL.format(values=values, cases=cases)
    got = {r.id: (r.n_rows, r.n_distinct, list(r.differing_columns))
           for r in P.conflicting_applications(spark, small_dir).collect()}
    want = {r[0]: (r[1], r[2], list(r[3] or [])) for r in duck(small_dir).sql(sql).fetchall()}
    assert got == want
    assert got, "the tables hold re-applications"
