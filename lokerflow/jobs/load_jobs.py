"""Staging and export jobs that write their own output under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import fresh_path
from ..operators.cleaning import nulls_from_tokens
from ..schemas import POSTINGS_SCHEMA, RAW_COLUMNS
from ..sources.csv_files import CSV_READ_OPTIONS, export_postings
from ..sources.tables import append_staging, read_staging
from .common import LATEST_DAY_SQL, day_filter, nulled_sql, resolve_day, tables


def load_staging_day(spark: SparkSession, tables_dir: str, load_date=None,
                     staging_path: str | None = None) -> DataFrame:
    """Append one day's raw batch (tokens made NULL) to a staging table and read the day back.

    The batch is the ``staged_postings`` rows of the day without their
    ``load_date``.  Without ``staging_path`` a new, empty staging table is
    made under the shared folder.
    """
    staged = tables(spark, tables_dir)("staged_postings")
    day_value = resolve_day(staged, load_date)
    raw = day_filter(staged, day_value).select(*RAW_COLUMNS)
    path = staging_path or fresh_path(spark, "staging")
    append_staging(nulls_from_tokens(raw), path, day_value)
    return read_staging(spark, path, day_value)


def export_postings_csv(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Export the whole postings table as a headed CSV and read it back with its schema."""
    postings = tables(spark, tables_dir)("posting_history")
    path = export_postings(postings, export_root or fresh_path(spark, "export"))
    return spark.read.schema(POSTINGS_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LOAD_STAGING_DAY_SQL = f"""
SELECT {', '.join(nulled_sql(c) for c in RAW_COLUMNS)}, load_date
FROM staged_postings WHERE load_date = {LATEST_DAY_SQL}
"""

# A CSV cannot tell '' from NULL, so an empty string comes back as NULL.
EXPORT_POSTINGS_CSV_SQL = """
SELECT NULLIF(job_titles, '') AS job_titles, NULLIF(type_work, '') AS type_work,
       NULLIF(city, '') AS city, NULLIF(prov, '') AS prov, lat, long,
       NULLIF(classification, '') AS classification, NULLIF(company, '') AS company,
       min_salary, max_salary, avg_salary, NULLIF(qualifications, '') AS qualifications, posting_date
FROM posting_history
"""
