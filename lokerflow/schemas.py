"""Explicit schemas of the raw batch, staging, postings and geo tables."""

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, FloatType, IntegerType,
    LongType, StringType, StructField, StructType,
)

# Raw batch columns in the order the extract job writes them.
RAW_COLUMNS = [
    "job_titles", "dates", "location", "type_work", "classification",
    "company", "salary", "scraped_at", "qualifications",
]

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

STAGING_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("load_date", DateType(), True)])

# Postings table columns in table order; posting_date is the partition column.
POSTING_COLUMNS = [
    "job_titles", "type_work", "city", "prov", "lat", "long", "classification",
    "company", "min_salary", "max_salary", "avg_salary", "qualifications",
    "posting_date",
]

POSTINGS_SCHEMA = StructType([
    StructField("job_titles", StringType(), True),
    StructField("type_work", StringType(), True),
    StructField("city", StringType(), True),
    StructField("prov", StringType(), True),
    StructField("lat", FloatType(), True),
    StructField("long", FloatType(), True),
    StructField("classification", StringType(), True),
    StructField("company", StringType(), True),
    StructField("min_salary", IntegerType(), True),
    StructField("max_salary", IntegerType(), True),
    StructField("avg_salary", IntegerType(), True),
    StructField("qualifications", StringType(), True),
    StructField("posting_date", DateType(), True),
])

GEO_SCHEMA = StructType([
    StructField("name", StringType(), True),
    StructField("lat", DoubleType(), True),
    StructField("long", DoubleType(), True),
])

PAGES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"

POSTING_KEY = ["job_titles", "company"]

RECOMMENDATION_SCHEMA = StructType([
    StructField("title", StringType(), True),
    StructField("company", StringType(), True),
    StructField("score", DoubleType(), True),
])

REJECT_SCHEMA = StructType([
    StructField("page_id", LongType(), True),
    StructField("pos", IntegerType(), True),
    StructField("detail_page_id", LongType(), True),
    StructField("missing", ArrayType(StringType()), True),
])

__all__ = [
    "RAW_COLUMNS", "RAW_SCHEMA", "STAGING_SCHEMA", "POSTING_COLUMNS",
    "POSTINGS_SCHEMA", "GEO_SCHEMA", "PAGES_SCHEMA", "POSTING_KEY",
    "RECOMMENDATION_SCHEMA", "REJECT_SCHEMA",
]
