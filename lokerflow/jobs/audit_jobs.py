"""Audit and sketch jobs over the staging and postings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import spread_if_narrow
from ..functions.tokens import NA_TOKENS
from ..operators import audits as A
from ..operators import sketches as S
from ..plans.transform import transform_postings
from ..schemas import RAW_COLUMNS
from .common import LATEST_DAY_SQL, day_filter, resolve_day, tables
from .staging_jobs import PARSED_STAGED_SQL


def staging_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of staged rows whose fields will not parse into useful values."""
    return A.staging_parse_audit(spread_if_narrow(tables(spark, tables_dir)("staged_postings")))


def staging_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging day and raw column: NULL, empty and missing-value-token counts."""
    return A.field_profile(tables(spark, tables_dir)("staged_postings"))


def staging_rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging days holding exact repeated rows (a run appended twice)."""
    return A.rerun_duplicates(tables(spark, tables_dir)("staged_postings"))


def late_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows filed under a day other than their scrape day."""
    return A.late_rows(tables(spark, tables_dir)("staged_postings"))


def blocked_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged pairs the load never adds again because they are already stored."""
    t = tables(spark, tables_dir)
    return A.blocked_reposts(t("staged_postings"), t("posting_history"))


def overwrite_loss_preview(spark: SparkSession, tables_dir: str, load_date=None) -> DataFrame:
    """Stored rows each replaced date would lose in a date-overwrite load."""
    t = tables(spark, tables_dir)
    staged, postings = t("staged_postings"), t("posting_history")
    day = day_filter(staged, resolve_day(staged, load_date))
    new_rows = transform_postings(day, t("province_geo"), postings, null_safe=False, batch_rows=day.count())
    return A.overwrite_loss(new_rows, postings)


def approx_distinct_companies_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct companies per province over the whole history."""
    return S.approx_distinct_by(tables(spark, tables_dir)("posting_history"), "prov", "company",
                                name="est_companies")


def approx_top_hiring_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies holding the largest shares of stored postings, with estimated rows."""
    return S.heavy_hitters(tables(spark, tables_dir)("posting_history"), "company")


def approx_daily_distinct_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (job_titles, company) pairs per staging day."""
    return S.approx_distinct_pairs_by(tables(spark, tables_dir)("staged_postings"), "load_date",
                                      name="est_postings")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

STAGING_PARSE_AUDIT_SQL = "WITH " + PARSED_STAGED_SQL + """
SELECT load_date, count(*) AS row_count,
  count(*) FILTER (WHERE age_unit IS NULL OR age_unit NOT IN ('detik', 'menit', 'jam', 'hari')) AS unknown_age,
  count(*) FILTER (WHERE salary IS NULL) AS no_salary,
  count(*) FILTER (WHERE salary IS NOT NULL AND min_salary = 0 AND max_salary = 0) AS salary_unread,
  count(*) FILTER (WHERE is_noise) AS noise,
  count(*) FILTER (WHERE prov IS NULL OR prov = '') AS no_province
FROM parsed GROUP BY load_date
"""

def _profile_sql() -> str:
    other = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS if t != "")
    parts = [f"""SELECT load_date, count(*) AS row_count, '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) FILTER (WHERE {c} = '') AS empty_count,
  count(*) FILTER (WHERE {c} IN ({other})) AS token_count
FROM staged_postings GROUP BY load_date""" for c in RAW_COLUMNS]
    return "\nUNION ALL\n".join(parts)


STAGING_FIELD_PROFILE_SQL = _profile_sql()

STAGING_RERUN_DUPLICATES_SQL = """
WITH r AS (SELECT load_date, count(*) AS n FROM staged_postings
           GROUP BY load_date, job_titles, dates, location, type_work, classification, company,
                    salary, scraped_at, qualifications)
SELECT load_date, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM r GROUP BY load_date
"""

LATE_STAGED_ROWS_SQL = """
WITH d AS (SELECT load_date, CAST(TRY_STRPTIME(substr(scraped_at, 1, 10), '%Y-%m-%d') AS DATE) AS scrape_date
           FROM staged_postings)
SELECT load_date, scrape_date, count(*) AS row_count FROM d
WHERE scrape_date IS NULL OR scrape_date <> load_date
GROUP BY load_date, scrape_date
"""

BLOCKED_REPOSTS_SQL = """
WITH s AS (SELECT job_titles, company, count(*) AS staged_rows, min(load_date) AS first_load_date
           FROM staged_postings WHERE job_titles IS NOT NULL AND company IS NOT NULL
           GROUP BY job_titles, company),
h AS (SELECT job_titles, company, max(posting_date) AS stored_date
      FROM posting_history WHERE job_titles IS NOT NULL AND company IS NOT NULL
      GROUP BY job_titles, company)
SELECT s.job_titles, s.company, s.staged_rows, s.first_load_date, h.stored_date
FROM s JOIN h ON s.job_titles = h.job_titles AND s.company = h.company
"""

OVERWRITE_LOSS_PREVIEW_SQL = "WITH " + PARSED_STAGED_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_titles, company ORDER BY
    posting_date IS NULL DESC, posting_date DESC NULLS LAST) AS rn
  FROM parsed WHERE load_date = {LATEST_DAY_SQL} AND NOT is_noise
),
fresh AS (
  SELECT * FROM ranked r WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM posting_history h
    WHERE h.job_titles = r.job_titles AND h.company = r.company AND h.job_titles <> '')
),
n AS (SELECT posting_date, count(*) AS new_rows FROM fresh GROUP BY posting_date),
s AS (SELECT posting_date, count(*) AS stored_rows FROM posting_history GROUP BY posting_date)
SELECT n.posting_date, n.new_rows, COALESCE(s.stored_rows, 0) AS lost_rows
FROM n LEFT JOIN s ON n.posting_date IS NOT DISTINCT FROM s.posting_date
"""
