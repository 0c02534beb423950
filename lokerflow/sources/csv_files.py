"""CSV readers and writers: raw batches, the postings export, the province file.

The files follow the usual spreadsheet conventions: a header line, commas
between fields, a field holding a comma, quote or line break quoted with
its quotes doubled, and spaces kept.  Readers take an explicit schema
(no inference pass) and turn missing-value tokens into NULL.

Exports and raw batches are written to new version folders and never
delete an earlier one; readers use the newest version that was finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..functions.tokens import NA_TOKENS
from ..operators.cleaning import nulls_from_tokens
from ..schemas import GEO_SCHEMA, POSTINGS_SCHEMA, RAW_SCHEMA
from .versions import latest_version, write_version

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder at a new path (fails if it exists)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             tokens=NA_TOKENS) -> DataFrame:
    """Read a headed CSV with ``schema``; '' and missing-value tokens become NULL."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return nulls_from_tokens(df, tokens=tokens)


def read_raw_batch(spark: SparkSession, path: str) -> DataFrame:
    """A raw scrape batch as handed from the extract job to the load."""
    return read_csv(spark, path, RAW_SCHEMA)


def read_geo(spark: SparkSession, path: str) -> DataFrame:
    """The province coordinate file, where the word null marks an unknown value."""
    return (spark.read.schema(GEO_SCHEMA)
            .options(**{**CSV_READ_OPTIONS, "nullValue": "null"}).csv(path))


def export_postings(postings: DataFrame, export_root: str) -> str:
    """Write the postings table as a new headed CSV version; returns its path.

    Every task writes its own part file, so the export runs in parallel;
    the version folder as a whole is the export.
    """
    rows = postings.select(*POSTINGS_SCHEMA.fieldNames())
    return write_version(postings.sparkSession, export_root, "export", lambda path: write_csv(rows, path))


def latest_export(spark: SparkSession, export_root: str) -> str | None:
    """Path of the newest finished export under ``export_root`` (None if none)."""
    return latest_version(spark, export_root, "export")


def write_raw_batch(batch: DataFrame, batch_root: str) -> str:
    """Write a raw batch as the newest version under ``batch_root``; returns its path."""
    return write_version(batch.sparkSession, batch_root, "batch", lambda path: write_csv(batch, path))


def latest_raw_batch(spark: SparkSession, batch_root: str) -> str | None:
    """Path of the newest finished raw batch under ``batch_root`` (None if none)."""
    return latest_version(spark, batch_root, "batch")


def read_postings_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as the dashboard does: postings schema, tokens as NULL."""
    return read_csv(spark, path, POSTINGS_SCHEMA)
