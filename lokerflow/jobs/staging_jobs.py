"""Jobs over the staging table: field parsers, the transform and its parts.

Each job is a function of ``(spark, tables_dir, ...)`` that reads the
Parquet tables of ``tables_dir`` and returns a lazy DataFrame.  Jobs that
work on one staging day take ``load_date``; by default they use the most
recent day in the staging table, the one a scheduled run would process.

Each job has a reference SQL text (DuckDB dialect, tables as views under
their own names) stating the same result; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import parsing as P
from ..operators import cleaning as C
from ..plans.transform import latest_clean_rows, transform_postings as _transform
from .common import LATEST_DAY_SQL, day_filter, resolve_day, tables


def parse_posting_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting date of every staged row from its relative age and scrape time."""
    staged = tables(spark, tables_dir)("staged_postings")
    return staged.select(
        "scraped_at", "dates",
        P.age_value("dates").alias("age_value"),
        P.age_unit("dates").alias("age_unit"),
        P.posting_date("scraped_at", "dates").alias("posting_date"),
    )


def split_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and aliased province of every distinct location text."""
    staged = tables(spark, tables_dir)("staged_postings")
    city, prov = P.location_parts("location")
    return staged.select("location").distinct().select("location", city.alias("city"), prov.alias("prov"))


def extract_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category inside the first parentheses of every distinct classification."""
    staged = tables(spark, tables_dir)("staged_postings")
    return (staged.select("classification").distinct()
            .select("classification", P.extract_category("classification").alias("category")))


def parse_salary_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and midpoint of every distinct salary text."""
    staged = tables(spark, tables_dir)("staged_postings")
    lo, hi = P.salary_min("salary"), P.salary_max("salary")
    return (staged.select("salary").distinct()
            .select("salary", lo.alias("min_salary"), hi.alias("max_salary"))
            .withColumn("avg_salary", P.salary_midpoint("min_salary", "max_salary")))


def clean_qualifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text and noise flag of every distinct qualifications text."""
    staged = tables(spark, tables_dir)("staged_postings")
    return (staged.select("qualifications").distinct()
            .withColumn("cleaned", P.clean_text("qualifications"))
            .withColumn("is_noise", P.is_noise("cleaned")))


_STAGED_FIELDS = ["dates", "location", "type_work", "classification", "salary",
                  "scraped_at", "qualifications"]


def latest_per_posting_key(spark: SparkSession, tables_dir: str, load_date=None) -> DataFrame:
    """Newest noise-free staged row per (job_titles, company) of one day."""
    staged = tables(spark, tables_dir)("staged_postings")
    day = day_filter(staged, resolve_day(staged, load_date))
    parsed = C.parse_staged(day).where("NOT is_noise")
    return C.latest_per_key(parsed, carry=["posting_date"] + _STAGED_FIELDS)


def known_posting_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (job_titles, company) pairs stored in the postings table."""
    return C.known_keys(tables(spark, tables_dir)("posting_history"))


def new_posting_keys(spark: SparkSession, tables_dir: str, load_date=None,
                     null_safe: bool = False) -> DataFrame:
    """Pairs of one staging day that the postings table does not hold yet."""
    t = tables(spark, tables_dir)
    staged = t("staged_postings")
    day_value = resolve_day(staged, load_date)
    day = day_filter(staged, day_value)
    pairs = latest_clean_rows(day).select("job_titles", "company")
    return C.only_new(pairs, t("posting_history"), null_safe=null_safe, batch_rows=day.count())


def attach_province_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates (0 when unknown) of every parsed province of the staging table."""
    t = tables(spark, tables_dir)
    _, prov = P.location_parts("location")
    provs = t("staged_postings").select(prov.alias("prov")).distinct()
    joined = C.attach_geo(provs, t("province_geo"))
    return joined.select(
        "prov",
        P.default_province("prov").alias("prov_out"),
        P.default_coordinate("geo_lat").alias("lat"),
        P.default_coordinate("geo_long").alias("long"),
    )


def transform_postings(spark: SparkSession, tables_dir: str, load_date=None,
                       null_safe: bool = False) -> DataFrame:
    """Cleaned, de-duplicated, geo-tagged new postings of one staging day."""
    t = tables(spark, tables_dir)
    staged = t("staged_postings")
    day = day_filter(staged, resolve_day(staged, load_date))
    return _transform(day, t("province_geo"), t("posting_history"), null_safe=null_safe,
                      batch_rows=day.count())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  PARSED_STAGED_SQL is the common parse of a staged
# row; the query texts below build on it.

PARSED_STAGED_SQL = r"""
parsed0 AS (
  SELECT s.*,
    TRY_CAST(regexp_extract(dates, 'Posted (\d+)', 1) AS INTEGER) AS age_value,
    lower(regexp_extract(dates, 'Posted \d+\s+(\w+)', 1)) AS age_unit,
    TRY_STRPTIME(scraped_at, '%Y-%m-%d %H:%M:%S') AS ts,
    upper(trim(split_part(location, ',', 1), ' ')) AS city,
    upper(trim(split_part(location, ',', 2), ' ')) AS prov0,
    regexp_extract(classification, '\((.*?)\)', 1) AS category,
    COALESCE(TRY_CAST(regexp_replace(split_part(salary, '–', 1), '[^0-9]', '', 'g') AS INTEGER), 0) AS min_salary,
    COALESCE(TRY_CAST(regexp_replace(split_part(salary, '–', 2), '[^0-9]', '', 'g') AS INTEGER), 0) AS max_salary,
    trim(regexp_replace(lower(qualifications), '[^a-z]+', ' ', 'g'), ' ') AS cleaned
  FROM staged_postings s
),
parsed AS (
  SELECT *,
    CAST(ts AS DATE) + CAST(floor((hour(ts) * 3600 + minute(ts) * 60 + second(ts)
      - CASE age_unit WHEN 'detik' THEN age_value::BIGINT WHEN 'menit' THEN age_value::BIGINT * 60
                      WHEN 'jam' THEN age_value::BIGINT * 3600 WHEN 'hari' THEN age_value::BIGINT * 86400
                      ELSE 31 * 86400 END) / 86400.0) AS INTEGER) AS posting_date,
    CASE WHEN city = 'JAKARTA RAYA' OR prov0 = 'JAKARTA RAYA' THEN 'DKI JAKARTA' ELSE prov0 END AS prov,
    CAST((min_salary::BIGINT + max_salary::BIGINT) // 2 AS INTEGER) AS avg_salary,
    (cleaned IS NULL OR regexp_matches(cleaned, '(what|how|berapa|which|kamu|expected|gaji|salary|senin)')) AS is_noise
  FROM parsed0
)
"""

PARSE_POSTING_AGE_SQL = "WITH " + PARSED_STAGED_SQL + """
SELECT scraped_at, dates, age_value, age_unit, posting_date FROM parsed
"""

SPLIT_LOCATION_SQL = "WITH " + PARSED_STAGED_SQL + """
SELECT DISTINCT location, city, prov FROM parsed
"""

EXTRACT_CATEGORY_SQL = "WITH " + PARSED_STAGED_SQL + """
SELECT DISTINCT classification, category FROM parsed
"""

PARSE_SALARY_RANGE_SQL = "WITH " + PARSED_STAGED_SQL + """
SELECT DISTINCT salary, min_salary, max_salary, avg_salary FROM parsed
"""

CLEAN_QUALIFICATIONS_SQL = "WITH " + PARSED_STAGED_SQL + """
SELECT DISTINCT qualifications, cleaned, is_noise FROM parsed
"""

LATEST_PER_POSTING_KEY_SQL = "WITH " + PARSED_STAGED_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_titles, company ORDER BY
    posting_date IS NULL DESC, posting_date DESC NULLS LAST, dates DESC NULLS LAST,
    location DESC NULLS LAST, type_work DESC NULLS LAST, classification DESC NULLS LAST,
    salary DESC NULLS LAST, scraped_at DESC NULLS LAST, qualifications DESC NULLS LAST) AS rn
  FROM parsed WHERE load_date = {LATEST_DAY_SQL} AND NOT is_noise
)
SELECT job_titles, company, posting_date, dates, location, type_work, classification,
       salary, scraped_at, qualifications
FROM ranked WHERE rn = 1
"""

KNOWN_POSTING_KEYS_SQL = """
SELECT DISTINCT job_titles, company FROM posting_history
"""

NEW_POSTING_KEYS_SQL = "WITH " + PARSED_STAGED_SQL + f""",
pairs AS (
  SELECT DISTINCT job_titles, company FROM parsed
  WHERE load_date = {LATEST_DAY_SQL} AND NOT is_noise
)
SELECT job_titles, company FROM pairs p
WHERE NOT EXISTS (
  SELECT 1 FROM posting_history h
  WHERE h.job_titles = p.job_titles AND h.company = p.company AND h.job_titles <> '')
"""

ATTACH_PROVINCE_COORDINATES_SQL = "WITH " + PARSED_STAGED_SQL + """
SELECT p.prov, COALESCE(NULLIF(p.prov, ''), 'UNKNOWN') AS prov_out,
       COALESCE(CAST(g.lat AS FLOAT), CAST(0 AS FLOAT)) AS lat,
       COALESCE(CAST(g.long AS FLOAT), CAST(0 AS FLOAT)) AS long
FROM (SELECT DISTINCT prov FROM parsed) p
LEFT JOIN province_geo g ON p.prov = g.name
"""

TRANSFORM_POSTINGS_SQL = "WITH " + PARSED_STAGED_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_titles, company ORDER BY
    posting_date IS NULL DESC, posting_date DESC NULLS LAST, type_work DESC NULLS LAST,
    city DESC NULLS LAST, prov DESC NULLS LAST, category DESC NULLS LAST,
    min_salary DESC, max_salary DESC, avg_salary DESC, cleaned DESC NULLS LAST) AS rn
  FROM parsed WHERE load_date = {LATEST_DAY_SQL} AND NOT is_noise
),
fresh AS (
  SELECT * FROM ranked r WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM posting_history h
    WHERE h.job_titles = r.job_titles AND h.company = r.company AND h.job_titles <> '')
)
SELECT f.job_titles, f.type_work, f.city, COALESCE(NULLIF(f.prov, ''), 'UNKNOWN') AS prov,
       COALESCE(CAST(g.lat AS FLOAT), CAST(0 AS FLOAT)) AS lat,
       COALESCE(CAST(g.long AS FLOAT), CAST(0 AS FLOAT)) AS long,
       f.category AS classification, f.company, f.min_salary, f.max_salary, f.avg_salary,
       f.cleaned AS qualifications, f.posting_date
FROM fresh f LEFT JOIN province_geo g ON f.prov = g.name
"""
