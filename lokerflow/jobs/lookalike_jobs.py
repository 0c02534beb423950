"""Jobs that find postings and names which are almost the same.

The reference SQL texts (DuckDB dialect) state the same results by comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import lookalikes
from .common import tables


def reworded_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged postings that the load takes for new ones, though only their title was reworded."""
    t = tables(spark, tables_dir)
    return lookalikes.reworded_reposts(t("staged_postings"), t("posting_history"))


def misspelt_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company, city and province names that look like typing errors of commoner ones."""
    return lookalikes.misspelt_names(tables(spark, tables_dir)("posting_history"))


REWORDED_REPOSTS_SQL = r"""
WITH stored AS (
  SELECT DISTINCT job_titles, company FROM posting_history WHERE job_titles IS NOT NULL AND company IS NOT NULL),
fresh AS (
  SELECT DISTINCT job_titles, company FROM staged_postings WHERE job_titles IS NOT NULL AND company IS NOT NULL
  EXCEPT SELECT * FROM stored),
w AS (
  SELECT *, list_filter(list_distinct(string_split(regexp_replace(lower(job_titles), '[^a-z]+', ' ', 'g'), ' ')),
                        lambda x: x <> '') AS words
  FROM (SELECT * FROM stored UNION SELECT * FROM fresh)),
pairs AS (
  SELECT f.job_titles, f.company, s.job_titles AS stored_title,
         len(list_intersect(a.words, b.words)) AS common, len(a.words) + len(b.words) AS total
  FROM fresh f JOIN w a USING (job_titles, company) JOIN stored s ON f.company = s.company
  JOIN w b ON b.job_titles = s.job_titles AND b.company = s.company)
SELECT job_titles, company, stored_title, common / (total - common) AS similarity
FROM pairs WHERE common > 0 AND common / (total - common) >= 0.75
"""

MISSPELT_NAMES_SQL = r"""
WITH spelt AS (
  SELECT 'company' AS field, company AS name FROM posting_history
  UNION ALL SELECT 'city', city FROM posting_history UNION ALL SELECT 'prov', prov FROM posting_history),
names AS (
  SELECT field, trim(regexp_replace(lower(name), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name,
         count(*) AS row_count
  FROM spelt WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT a.field, a.name, b.name AS near_name, a.row_count, b.row_count AS near_count
FROM names a JOIN names b
  ON a.field = b.field AND a.name <> b.name AND b.row_count >= a.row_count AND abs(length(a.name) - length(b.name)) <= 1
WHERE a.name <> '' AND b.name <> '' AND damerau_levenshtein(a.name, b.name) = 1
"""
