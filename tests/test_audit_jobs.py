"""Audits against reference SQL; sketches against exact counts."""

import os
from collections import Counter

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root
from lokerflow.jobs import audit_jobs as J

CASES = [
    (J.staging_parse_audit, J.STAGING_PARSE_AUDIT_SQL),
    (J.staging_rerun_duplicates, J.STAGING_RERUN_DUPLICATES_SQL),
    (J.staging_field_profile, J.STAGING_FIELD_PROFILE_SQL),
    (J.late_staged_rows, J.LATE_STAGED_ROWS_SQL),
    (J.blocked_reposts, J.BLOCKED_REPOSTS_SQL),
    (J.overwrite_loss_preview, J.OVERWRITE_LOSS_PREVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(job(spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), sql)
    assert_same_rows(got, want, job.__name__)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_companies_within_five_percent(spark, duck, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = dict(J.approx_distinct_companies_by_province(spark, tables_dir).collect())
    exact = dict(duck(tables_dir).execute(
        "SELECT prov, count(DISTINCT company) FROM posting_history GROUP BY prov").fetchall())
    assert set(got) == set(exact)
    for prov, n in exact.items():
        assert abs(got[prov] - n) <= 0.05 * n, (prov, got[prov], n)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_daily_distinct_postings_within_five_percent(spark, duck, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = dict(J.approx_daily_distinct_postings(spark, tables_dir).collect())
    exact = dict(duck(tables_dir).execute(
        "SELECT load_date, count(*) FROM (SELECT DISTINCT load_date, job_titles, company "
        "FROM staged_postings) GROUP BY load_date").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_top_hiring_companies_shares(spark, duck, folder):
    tables_dir = os.path.join(data_root(), folder)
    rows = J.approx_top_hiring_companies(spark, tables_dir).collect()
    got = {r.company: r.est_rows for r in rows}
    counts = Counter(dict(duck(tables_dir).execute(
        "SELECT company, count(*) FROM posting_history WHERE company IS NOT NULL GROUP BY company").fetchall()))
    total = sum(counts.values())
    assert len(rows) <= 20
    for company, n in counts.items():
        if n >= 0.05 * total:
            assert company in got
        if n < 0.01 * total:
            assert company not in got
    for company, est in got.items():
        assert abs(est - counts[company]) <= 0.02 * counts[company]
