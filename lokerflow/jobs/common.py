"""Shared pieces of the ready-made jobs over a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tokens import NA_TOKENS
from ..sources.tables import read_table


def tables(spark: SparkSession, tables_dir: str):
    """Accessor for the named tables of a folder: ``tables(...)('staged_postings')``."""
    return lambda name: read_table(spark, tables_dir, name)


def latest_load_date(staged: DataFrame) -> dt.date | None:
    """Most recent staging day: the day a scheduled run would process.

    A single aggregated value comes back to the driver (Parquet min/max
    statistics make it cheap) so the day can be used as a literal filter,
    which Spark pushes down to the scan.
    """
    return staged.agg(F.max("load_date")).first()[0]


def day_filter(df: DataFrame, load_date) -> DataFrame:
    return df.where(F.col("load_date") == F.lit(str(load_date)).cast("date"))


def resolve_day(staged: DataFrame, load_date=None):
    return load_date if load_date is not None else latest_load_date(staged)


# SQL fragment naming the most recent staging day, used by the reference SQL.
LATEST_DAY_SQL = "(SELECT max(load_date) FROM staged_postings)"

# The missing-value tokens as a SQL list, for the reference SQL texts.
TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def nulled_sql(c: str) -> str:
    """SQL select item: column ``c`` with missing-value tokens made NULL, keeping its name."""
    return f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"
