"""Jobs about the job market and the upkeep of the postings table.

The reference SQL texts (DuckDB dialect) state the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import fresh_path
from ..operators import categories, market, repairs, skill_graph
from ..sources.tables import read_postings
from .common import tables


def skill_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests ask for each word, and how many postings offer it."""
    t = tables(spark, tables_dir)
    return market.skill_gap(t("skill_requests"), t("posting_history"))


def vacancy_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each vacancy stayed on the board, and when it came back."""
    return market.vacancy_spells(tables(spark, tables_dir)("staged_postings"))


def salary_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each category pays per month, from the salary texts of distinct offers."""
    return market.salary_benchmark(tables(spark, tables_dir)("staged_postings"))


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored spelling of a company with its main name."""
    return repairs.company_name_variants(tables(spark, tables_dir)("posting_history"))


def place_unknown_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real provinces for stored places that the map does not know."""
    t = tables(spark, tables_dir)
    return repairs.place_unknown_provinces(t("posting_history"), t("province_geo"))


def repair_postings_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The postings table written anew with each posting once and present coordinates."""
    t = tables(spark, tables_dir)
    done = repairs.repair_postings(t("posting_history"), t("province_geo"), root or fresh_path(spark, "repaired"))
    return read_postings(spark, done.postings_path)


def update_stored_postings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The postings table written anew with the values of each posting's last scrape."""
    t = tables(spark, tables_dir)
    done = repairs.update_postings(t("posting_history"), t("staged_postings"), t("province_geo"),
                                   root or fresh_path(spark, "updated"))
    return read_postings(spark, done.postings_path)


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every stored posting, learned from other postings' titles."""
    return categories.suggest_categories(tables(spark, tables_dir)("posting_history"))


def vacancy_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long vacancies of each category stay listed, with open ones counted as still listed."""
    return market.vacancy_survival(tables(spark, tables_dir)("staged_postings"))


def fair_company_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What companies pay, with means of few offers drawn towards the overall mean."""
    return market.fair_company_pay(tables(spark, tables_dir)("staged_postings"))


def related_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills lie near each other in employers' postings."""
    t = tables(spark, tables_dir)
    return skill_graph.related_skills(t("skill_requests"), t("posting_history"))


VACANCY_SPELLS_SQL = """
WITH seen AS (
  SELECT DISTINCT job_titles, company, try_cast(substr(scraped_at, 1, 10) AS DATE) AS day FROM staged_postings
  WHERE regexp_matches(scraped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS number FROM (SELECT DISTINCT day FROM seen WHERE day IS NOT NULL)),
runs AS (
  SELECT s.*, number, number - row_number() OVER (PARTITION BY job_titles, company ORDER BY day) AS run
  FROM seen s JOIN days USING (day))
SELECT job_titles, company,
       CAST(row_number() OVER (PARTITION BY job_titles, company ORDER BY min(day)) AS INTEGER) AS spell_no,
       min(day) AS first_seen, max(day) AS last_seen, count(*) AS scrape_days,
       max(number) = (SELECT max(number) FROM days) AS still_open
FROM runs GROUP BY job_titles, company, run
"""

PLACE_UNKNOWN_PROVINCES_SQL = """
WITH placed AS (
  SELECT city, prov, count(*) AS n FROM posting_history
  WHERE prov IN (SELECT name FROM province_geo) AND city IS NOT NULL GROUP BY city, prov),
named AS (
  SELECT city, max(prov) AS prov FROM placed p
  WHERE n = (SELECT max(n) FROM placed q WHERE q.city = p.city) GROUP BY city HAVING count(*) = 1),
meaning AS (
  SELECT name AS clue, name AS means FROM province_geo
  UNION ALL SELECT city, prov FROM named WHERE city NOT IN (SELECT name FROM province_geo)),
unplaced AS (
  SELECT city, prov, count(*) AS job_count FROM posting_history
  WHERE prov IS NULL OR prov NOT IN (SELECT name FROM province_geo) GROUP BY city, prov)
SELECT u.city, u.prov, COALESCE(a.means, b.means) AS new_prov, u.job_count
FROM unplaced u LEFT JOIN meaning a ON u.prov = a.clue LEFT JOIN meaning b ON u.city = b.clue
"""
