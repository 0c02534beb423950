"""Whole-dashboard jobs: one selection in one pass, and every saved selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.reports import EVERYTHING, Selection
from ..plans.dashboard import dashboard_reports as _dashboard, saved_filter_kpis
from .common import TOKENS_SQL, tables


def dashboard_reports(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Every dashboard figure of a selection as one long table, one row per figure.

    ``report`` names one of the 22 reports, ``keys`` its row (a JSON object) and
    ``figure`` its column; numbers are in ``value``, texts in ``label``.  Use
    :func:`lokerflow.plans.dashboard.dashboard_reports` for the report tables.
    """
    return _dashboard(tables(spark, tables_dir)("posting_history"), sel).figures()


def reports_for_saved_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures for every saved dashboard selection."""
    t = tables(spark, tables_dir)
    return saved_filter_kpis(t("report_filters"), t("posting_history"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every selection against every row.

REPORTS_FOR_SAVED_FILTERS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN job_titles IN ({TOKENS_SQL}) THEN NULL ELSE job_titles END AS job_titles,
         prov, classification,
         CASE WHEN company IN ({TOKENS_SQL}) THEN NULL ELSE company END AS company,
         min_salary, max_salary, avg_salary
  FROM posting_history
  WHERE prov IS NOT NULL AND prov NOT IN ({TOKENS_SQL})
    AND classification IS NOT NULL AND classification NOT IN ({TOKENS_SQL})),
m AS (
  SELECT f.filter_id, f.salary_lo, f.salary_hi, r.*
  FROM report_filters f JOIN r
    ON (f.provinces IS NULL OR list_contains(f.provinces, r.prov))
   AND (f.classifications IS NULL OR list_contains(f.classifications, r.classification))),
k AS (
  SELECT * FROM m WHERE avg_salary IS NOT NULL
    AND (salary_lo IS NULL OR avg_salary >= salary_lo) AND (salary_hi IS NULL OR avg_salary <= salary_hi)),
h AS (SELECT filter_id, count(*) > 0 AS has_rows FROM m GROUP BY filter_id),
a AS (SELECT filter_id, count(job_titles) AS total_job_titles, count(DISTINCT company) AS total_companies,
             CAST(min(min_salary) AS INTEGER) AS min_salary, CAST(max(max_salary) AS INTEGER) AS max_salary,
             avg(avg_salary) AS avg_salary
      FROM k GROUP BY filter_id)
SELECT f.filter_id, COALESCE(h.has_rows, false) AS has_rows,
       COALESCE(a.total_job_titles, 0) AS total_job_titles, COALESCE(a.total_companies, 0) AS total_companies,
       a.min_salary, a.max_salary, a.avg_salary
FROM report_filters f LEFT JOIN h USING (filter_id) LEFT JOIN a USING (filter_id)
"""
