"""Staging append and the CSV export round trip."""

import os

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root
from lokerflow.jobs import load_jobs as J

CASES = [
    (J.load_staging_day, J.LOAD_STAGING_DAY_SQL),
    (J.export_postings_csv, J.EXPORT_POSTINGS_CSV_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(job(spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), sql)
    if job is J.export_postings_csv:
        # an empty string may come back as NULL
        want = [tuple(None if v == "" else v for v in r) for r in want]
        got = [tuple(None if v == "" else v for v in r) for r in got]
    assert_same_rows(got, want, job.__name__)


def test_staging_rerun_appends_again(spark, tmp_path):
    from lokerflow.sources.tables import append_staging, read_staging
    # made-up rows for the test
    raw = spark.createDataFrame(
        [("Data Engineer", "Posted 3 jam yang lalu", "Bandung, Jawa Barat", "Full time", "IT (Software)",
          "NA", None, "2025-07-10 10:00:00", "Python; SQL")],
        "job_titles string, dates string, location string, type_work string, classification string, "
        "company string, salary string, scraped_at string, qualifications string")
    path = str(tmp_path / "staging")
    from lokerflow.operators.cleaning import nulls_from_tokens
    append_staging(nulls_from_tokens(raw), path, "2025-07-10")
    append_staging(nulls_from_tokens(raw), path, "2025-07-10")
    rows = read_staging(spark, path, "2025-07-10").collect()
    assert len(rows) == 2
    assert all(r.company is None for r in rows)
    assert read_staging(spark, path, "2025-07-09").count() == 0
