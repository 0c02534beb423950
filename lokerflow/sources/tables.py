"""Readers and writers of the staging and postings tables (Parquet).

Staging is partitioned by ``load_date`` and only ever appended to.  The
postings table is partitioned by ``posting_date``; new rows are appended,
or, in the replace mode, they replace the date partitions they carry
(Spark's dynamic partition overwrite), the legacy load mode, which is why
it loses stored rows of those dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schemas import POSTING_COLUMNS, POSTINGS_SCHEMA, RAW_COLUMNS, STAGING_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables: ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def append_staging(raw: DataFrame, staging_path: str, load_date: dt.date | str) -> None:
    """Append a raw batch to the staging partition of ``load_date``.

    A rerun appends the batch again, as a plain INSERT would.
    """
    (raw.select(*RAW_COLUMNS)
        .withColumn("load_date", F.lit(str(load_date)).cast("date"))
        .write.mode("append").partitionBy("load_date").parquet(staging_path))


def read_staging(spark: SparkSession, staging_path: str,
                 load_date: dt.date | str | None = None) -> DataFrame:
    """Scan the staging table, optionally one day (pruned to that partition)."""
    try:
        df = spark.read.schema(STAGING_SCHEMA).parquet(staging_path)
    except AnalysisException:
        df = spark.createDataFrame([], STAGING_SCHEMA)
    if load_date is not None:
        df = df.where(F.col("load_date") == F.lit(str(load_date)).cast("date"))
    return df


def read_postings(spark: SparkSession, postings_path: str) -> DataFrame:
    """Scan the postings table; an empty frame when it does not exist yet."""
    try:
        return spark.read.schema(POSTINGS_SCHEMA).parquet(postings_path).select(*POSTING_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], POSTINGS_SCHEMA)


def write_postings(df: DataFrame, postings_path: str, mode: str = "append") -> None:
    """Write postings rows into ``posting_date`` partitions.

    ``mode='append'`` adds the rows.  ``mode='replace_dates'`` replaces
    every date partition present in ``df`` and leaves the others alone
    (dynamic partition overwrite); stored rows of a replaced date are lost.
    Rows are rebalanced by date first so each partition gets few files.
    """
    out = df.select(*POSTING_COLUMNS).hint("rebalance", "posting_date")
    writer = out.write.partitionBy("posting_date")
    if mode == "append":
        writer.mode("append").parquet(postings_path)
    elif mode == "replace_dates":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(postings_path)
    else:
        raise ValueError(f"unknown write mode {mode!r}; use 'append' or 'replace_dates'")
