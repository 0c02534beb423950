"""Staging parsers and the transform against their reference SQL."""

import os

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root
from lokerflow.jobs import staging_jobs as J

CASES = [
    (J.parse_posting_age, J.PARSE_POSTING_AGE_SQL),
    (J.split_location, J.SPLIT_LOCATION_SQL),
    (J.extract_category, J.EXTRACT_CATEGORY_SQL),
    (J.parse_salary_range, J.PARSE_SALARY_RANGE_SQL),
    (J.clean_qualifications, J.CLEAN_QUALIFICATIONS_SQL),
    (J.latest_per_posting_key, J.LATEST_PER_POSTING_KEY_SQL),
    (J.known_posting_keys, J.KNOWN_POSTING_KEYS_SQL),
    (J.new_posting_keys, J.NEW_POSTING_KEYS_SQL),
    (J.attach_province_coordinates, J.ATTACH_PROVINCE_COORDINATES_SQL),
    (J.transform_postings, J.TRANSFORM_POSTINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(job(spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), sql)
    assert_same_rows(got, want, job.__name__)
