"""Dashboard report jobs over the postings table.

Each job takes an optional :class:`~lokerflow.operators.reports.Selection`;
the default selects every province, every category and the whole salary
range, which is the dashboard's opening view.  The reference SQL texts
(DuckDB dialect) state the same results for the default selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as R
from ..operators.reports import EVERYTHING, Selection
from ..operators.sketches import quantiles_by
from .common import TOKENS_SQL, nulled_sql, tables


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir)("posting_history")


def _rows(spark, tables_dir, sel: Selection) -> DataFrame:
    return R.report_rows(_postings(spark, tables_dir), sel)


def filter_report_rows(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Rows of the postings table that a selection keeps; the base of every report."""
    return _rows(spark, tables_dir, sel)


def report_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and category choices offered, from the unfiltered table."""
    return R.facet_values(_postings(spark, tables_dir))


def report_has_rows(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Whether the province and category choice leaves any posting."""
    return R.has_rows(R.selected_rows(_postings(spark, tables_dir), sel))


def salary_bounds(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Least and greatest midpoint salary of the province and category choice."""
    return R.salary_bounds(R.selected_rows(_postings(spark, tables_dir), sel))


def kpi_summary(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Headline figures of a selection."""
    return R.kpi_summary(_rows(spark, tables_dir, sel))


def kpi_labels(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Money labels of the headline salary figures."""
    return R.kpi_labels(kpi_summary(spark, tables_dir, sel))


def count_by_province(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Rows per province of a selection, the figure behind the map."""
    return R.count_by_province(_rows(spark, tables_dir, sel))


def province_map(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Map points of a selection: coordinates, row count and marker radius per province point."""
    return R.province_map(_rows(spark, tables_dir, sel))


def map_center(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Plain average of the map points' coordinates."""
    return R.map_center(province_map(spark, tables_dir, sel))


def provinces_without_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored provinces the province table cannot place, with row counts."""
    t = tables(spark, tables_dir)
    return R.provinces_without_coordinates(t("posting_history"), t("province_geo"))


def daily_postings(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Rows per posting day of a selection, with the day-month-year label."""
    return R.daily_postings(_rows(spark, tables_dir, sel))


def distinct_daily_totals(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Number of different daily totals, which sizes the chart's count axis."""
    return R.distinct_daily_totals(daily_postings(spark, tables_dir, sel))


def peak_posting_day(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Busiest posting day of a selection (the earliest on a tie)."""
    return R.peak_posting_day(daily_postings(spark, tables_dir, sel))


def daily_by_classification(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Rows per posting day and category of a selection."""
    return R.daily_by_classification(_rows(spark, tables_dir, sel))


def classification_trend_wide(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Category trend as one row per day and one count column per category."""
    return R.classification_trend_wide(_rows(spark, tables_dir, sel))


def work_type_share(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Rows per work type and their percentage of the selection."""
    return R.work_type_share(_rows(spark, tables_dir, sel))


def count_by_classification(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Titled rows per category of a selection, largest first."""
    return R.count_by_classification(_rows(spark, tables_dir, sel))


def count_by_company(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Rows per company of a selection, largest first."""
    return R.count_by_company(_rows(spark, tables_dir, sel))


def count_by_province_classification(spark: SparkSession, tables_dir: str,
                                     sel: Selection = EVERYTHING) -> DataFrame:
    """Titled rows per province and category of a selection."""
    return R.count_by_province_classification(_rows(spark, tables_dir, sel))


def mean_salary_by_company(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Mean midpoint salary and titled rows per company of a selection."""
    return R.mean_salary_by(_rows(spark, tables_dir, sel), "company")


def mean_salary_by_province(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING) -> DataFrame:
    """Mean midpoint salary and titled rows per province of a selection."""
    return R.mean_salary_by(_rows(spark, tables_dir, sel), "prov")


def mean_salary_by_classification(spark: SparkSession, tables_dir: str,
                                  sel: Selection = EVERYTHING) -> DataFrame:
    """Mean midpoint salary and titled rows per category of a selection."""
    return R.mean_salary_by(_rows(spark, tables_dir, sel), "classification")


def top_paying_companies(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING,
                         k: int = 5) -> DataFrame:
    """The k companies with the highest mean midpoint salary."""
    return R.top_paying(_rows(spark, tables_dir, sel), "company", k)


def top_paying_provinces(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING,
                         k: int = 5) -> DataFrame:
    """The k provinces with the highest mean midpoint salary."""
    return R.top_paying(_rows(spark, tables_dir, sel), "prov", k)


def top_paying_classifications(spark: SparkSession, tables_dir: str, sel: Selection = EVERYTHING,
                               k: int = 5) -> DataFrame:
    """The k categories with the highest mean midpoint salary."""
    return R.top_paying(_rows(spark, tables_dir, sel), "classification", k)


# Columns after the date that make the preview order total.
_PREVIEW_TIEBREAK = ["job_titles", "company", "type_work", "city", "prov", "classification",
                     "min_salary", "max_salary", "avg_salary", "lat", "long", "qualifications"]


def preview_postings(spark: SparkSession, tables_dir: str, n: int = 5,
                     order: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` postings in ``order``, by default newest posting_date first (NULLs last)."""
    order = list(order or [F.col("posting_date").desc_nulls_last()])
    order += [F.col(c).asc_nulls_first() for c in _PREVIEW_TIEBREAK]
    return R.preview(_postings(spark, tables_dir), n, order)


def salary_distribution_by_category(spark: SparkSession, tables_dir: str,
                                    sel: Selection = EVERYTHING) -> DataFrame:
    """Quantiles (10th to 90th) of known midpoint salaries per category of a selection.

    Unknown salaries are stored as 0, so they are left out here rather than
    dragging every quantile down.
    """
    rows = _rows(spark, tables_dir, sel).where((F.col("avg_salary") > 0) & F.col("classification").isNotNull())
    return quantiles_by(rows, "classification", "avg_salary")


def postings_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(job_titles, company) pairs stored more than once."""
    return R.key_audit(_postings(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default selection.

SELECTED_ROWS_SQL = f"""
selected AS (
  SELECT {nulled_sql('job_titles')}, {nulled_sql('type_work')}, {nulled_sql('city')}, prov, lat, long, classification,
         {nulled_sql('company')}, min_salary, max_salary, avg_salary, {nulled_sql('qualifications')}, posting_date
  FROM posting_history
  WHERE prov IS NOT NULL AND prov NOT IN ({TOKENS_SQL})
    AND classification IS NOT NULL AND classification NOT IN ({TOKENS_SQL})
),
report_rows AS (SELECT * FROM selected WHERE avg_salary IS NOT NULL)
"""

FILTER_REPORT_ROWS_SQL = "WITH " + SELECTED_ROWS_SQL + "SELECT * FROM report_rows"

REPORT_FACETS_SQL = f"""
SELECT DISTINCT 'prov' AS facet, prov AS value FROM posting_history
WHERE prov IS NOT NULL AND prov NOT IN ({TOKENS_SQL})
UNION
SELECT DISTINCT 'classification', classification FROM posting_history
WHERE classification IS NOT NULL AND classification NOT IN ({TOKENS_SQL})
"""

REPORT_HAS_ROWS_SQL = "WITH " + SELECTED_ROWS_SQL + "SELECT count(*) > 0 AS has_rows FROM selected"

SALARY_BOUNDS_SQL = "WITH " + SELECTED_ROWS_SQL + """
SELECT CAST(min(avg_salary) AS INTEGER) AS lo, CAST(max(avg_salary) AS INTEGER) AS hi FROM selected
"""

KPI_SUMMARY_SQL = "WITH " + SELECTED_ROWS_SQL + """
SELECT count(job_titles) AS total_job_titles, count(DISTINCT company) AS total_companies,
       CAST(min(min_salary) AS INTEGER) AS min_salary, CAST(max(max_salary) AS INTEGER) AS max_salary,
       avg(avg_salary) AS avg_salary
FROM report_rows
"""

KPI_LABELS_SQL = "WITH " + SELECTED_ROWS_SQL + """,
k AS (SELECT min(min_salary) AS lo, max(max_salary) AS hi, avg(avg_salary) AS mean FROM report_rows)
SELECT 'Rp ' || format('{:,}', CAST(lo AS BIGINT)) AS min_label,
       'Rp ' || format('{:,}', CAST(round_even(mean, 0) AS BIGINT)) AS avg_label,
       'Rp ' || format('{:,}', CAST(hi AS BIGINT)) AS max_label
FROM k
"""

COUNT_BY_PROVINCE_SQL = "WITH " + SELECTED_ROWS_SQL + """
SELECT prov, count(*) AS job_count FROM report_rows GROUP BY prov
"""

PROVINCE_MAP_SQL = "WITH " + SELECTED_ROWS_SQL + """,
pts AS (SELECT DISTINCT prov, lat, long FROM report_rows),
cnt AS (SELECT prov, count(*) AS job_count FROM report_rows GROUP BY prov)
SELECT p.prov, p.lat, p.long, c.job_count, c.job_count * 2000 AS radius
FROM pts p JOIN cnt c ON p.prov = c.prov
"""

MAP_CENTER_SQL = "WITH " + SELECTED_ROWS_SQL + """,
pts AS (SELECT DISTINCT prov, lat, long FROM report_rows)
SELECT avg(lat) AS lat, avg(long) AS long FROM pts
"""

PROVINCES_WITHOUT_COORDINATES_SQL = """
WITH cnt AS (SELECT prov, count(*) AS job_count FROM posting_history GROUP BY prov)
SELECT c.prov, c.job_count, EXISTS (SELECT 1 FROM province_geo g WHERE g.name = c.prov) AS in_geo
FROM cnt c
WHERE NOT EXISTS (SELECT 1 FROM province_geo g
                  WHERE g.name = c.prov AND g.lat IS NOT NULL AND g.long IS NOT NULL)
"""

DAILY_POSTINGS_SQL = "WITH " + SELECTED_ROWS_SQL + """
SELECT posting_date, count(*) AS total_postings, strftime(posting_date, '%d-%m-%Y') AS posting_date_label
FROM report_rows WHERE posting_date IS NOT NULL GROUP BY posting_date
"""

DISTINCT_DAILY_TOTALS_SQL = "WITH " + SELECTED_ROWS_SQL + """,
d AS (SELECT posting_date, count(*) AS n FROM report_rows WHERE posting_date IS NOT NULL GROUP BY posting_date)
SELECT count(DISTINCT n) AS distinct_totals FROM d
"""

PEAK_POSTING_DAY_SQL = "WITH " + SELECTED_ROWS_SQL + """,
d AS (SELECT posting_date, count(*) AS total_postings FROM report_rows
      WHERE posting_date IS NOT NULL GROUP BY posting_date)
SELECT posting_date, total_postings, strftime(posting_date, '%d-%m-%Y') AS posting_date_label
FROM d ORDER BY total_postings DESC, posting_date ASC LIMIT 1
"""

DAILY_BY_CLASSIFICATION_SQL = "WITH " + SELECTED_ROWS_SQL + """
SELECT posting_date, classification, count(*) AS count FROM report_rows
WHERE posting_date IS NOT NULL AND classification IS NOT NULL GROUP BY posting_date, classification
"""

WORK_TYPE_SHARE_SQL = "WITH " + SELECTED_ROWS_SQL + """,
c AS (SELECT type_work, count(*) AS count FROM report_rows WHERE type_work IS NOT NULL GROUP BY type_work)
SELECT type_work, count,
       round_even(CAST(count AS DOUBLE) / CAST((SELECT sum(count) FROM c) AS DOUBLE) * 100.0 * 100, 0) / 100
         AS percent
FROM c
"""

COUNT_BY_CLASSIFICATION_SQL = "WITH " + SELECTED_ROWS_SQL + """
SELECT classification, count(job_titles) AS job_titles FROM report_rows GROUP BY classification
"""

COUNT_BY_COMPANY_SQL = "WITH " + SELECTED_ROWS_SQL + """
SELECT company, count(*) AS job_count FROM report_rows WHERE company IS NOT NULL GROUP BY company
"""

COUNT_BY_PROVINCE_CLASSIFICATION_SQL = "WITH " + SELECTED_ROWS_SQL + """
SELECT prov, classification, count(job_titles) AS job_titles FROM report_rows GROUP BY prov, classification
"""


def _mean_by_sql(dim: str) -> str:
    return "WITH " + SELECTED_ROWS_SQL + f"""
SELECT {dim}, avg(avg_salary) AS avg_salary, count(job_titles) AS job_count
FROM report_rows WHERE {dim} IS NOT NULL GROUP BY {dim}
"""


def _top_sql(dim: str) -> str:
    return "WITH " + SELECTED_ROWS_SQL + f"""
SELECT {dim}, avg(avg_salary) AS avg_salary
FROM report_rows WHERE {dim} IS NOT NULL GROUP BY {dim}
ORDER BY avg_salary DESC, {dim} ASC LIMIT 5
"""


MEAN_SALARY_BY_COMPANY_SQL = _mean_by_sql("company")
MEAN_SALARY_BY_PROVINCE_SQL = _mean_by_sql("prov")
MEAN_SALARY_BY_CLASSIFICATION_SQL = _mean_by_sql("classification")
TOP_PAYING_COMPANIES_SQL = _top_sql("company")
TOP_PAYING_PROVINCES_SQL = _top_sql("prov")
TOP_PAYING_CLASSIFICATIONS_SQL = _top_sql("classification")

PREVIEW_POSTINGS_SQL = """
SELECT * FROM posting_history
ORDER BY posting_date DESC NULLS LAST, job_titles ASC NULLS FIRST, company ASC NULLS FIRST,
  type_work ASC NULLS FIRST, city ASC NULLS FIRST, prov ASC NULLS FIRST,
  classification ASC NULLS FIRST, min_salary ASC NULLS FIRST, max_salary ASC NULLS FIRST,
  avg_salary ASC NULLS FIRST, lat ASC NULLS FIRST, long ASC NULLS FIRST, qualifications ASC NULLS FIRST
LIMIT 5
"""

POSTINGS_KEY_AUDIT_SQL = """
SELECT job_titles, company, count(*) AS row_count, count(DISTINCT posting_date) AS date_count
FROM posting_history GROUP BY job_titles, company HAVING count(*) >= 2
"""
