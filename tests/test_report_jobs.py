"""Dashboard reports against their reference SQL, plus order and edge cases."""

import os

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root
from lokerflow.jobs import report_jobs as J

CASES = [
    (J.filter_report_rows, J.FILTER_REPORT_ROWS_SQL),
    (J.report_facets, J.REPORT_FACETS_SQL),
    (J.report_has_rows, J.REPORT_HAS_ROWS_SQL),
    (J.salary_bounds, J.SALARY_BOUNDS_SQL),
    (J.kpi_summary, J.KPI_SUMMARY_SQL),
    (J.kpi_labels, J.KPI_LABELS_SQL),
    (J.count_by_province, J.COUNT_BY_PROVINCE_SQL),
    (J.province_map, J.PROVINCE_MAP_SQL),
    (J.map_center, J.MAP_CENTER_SQL),
    (J.provinces_without_coordinates, J.PROVINCES_WITHOUT_COORDINATES_SQL),
    (J.daily_postings, J.DAILY_POSTINGS_SQL),
    (J.distinct_daily_totals, J.DISTINCT_DAILY_TOTALS_SQL),
    (J.peak_posting_day, J.PEAK_POSTING_DAY_SQL),
    (J.daily_by_classification, J.DAILY_BY_CLASSIFICATION_SQL),
    (J.work_type_share, J.WORK_TYPE_SHARE_SQL),
    (J.count_by_classification, J.COUNT_BY_CLASSIFICATION_SQL),
    (J.count_by_company, J.COUNT_BY_COMPANY_SQL),
    (J.count_by_province_classification, J.COUNT_BY_PROVINCE_CLASSIFICATION_SQL),
    (J.mean_salary_by_company, J.MEAN_SALARY_BY_COMPANY_SQL),
    (J.mean_salary_by_province, J.MEAN_SALARY_BY_PROVINCE_SQL),
    (J.mean_salary_by_classification, J.MEAN_SALARY_BY_CLASSIFICATION_SQL),
    (J.top_paying_companies, J.TOP_PAYING_COMPANIES_SQL),
    (J.top_paying_provinces, J.TOP_PAYING_PROVINCES_SQL),
    (J.top_paying_classifications, J.TOP_PAYING_CLASSIFICATIONS_SQL),
    (J.preview_postings, J.PREVIEW_POSTINGS_SQL),
    (J.postings_key_audit, J.POSTINGS_KEY_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(job(spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), sql)
    assert_same_rows(got, want, job.__name__)


def test_salary_quantiles_are_data_values_of_the_right_rank(spark, duck, sf_mid):
    got = {r.classification: r for r in J.salary_distribution_by_category(spark, sf_mid).collect()}
    rows = duck(sf_mid).execute(
        f"WITH {J.SELECTED_ROWS_SQL} SELECT classification, list(avg_salary) FROM report_rows "
        "WHERE avg_salary > 0 GROUP BY classification").fetchall()
    assert set(got) == {c for c, _ in rows}
    for cat, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[cat]
        assert r.n == n
        for p, v in ((0.1, r.p10), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert v in values
            below = sum(x < v for x in values) / n
            at_most = sum(x <= v for x in values) / n
            eps = 1 / 10_000 + 1 / n
            assert below <= p + eps and at_most >= p - eps, (cat, p, v)
