"""Versioned outputs: every write makes a new folder, and readers take the newest finished one.

A version counts once it is recorded in the root's ledger, which happens
after its files are written.  A write that died half-way is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LEDGER = "finished-versions"


def write_version(spark: SparkSession, root: str, prefix: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder under ``root``, then record it; returns its path."""
    root = root.rstrip("/")
    # UTC time to the microsecond first, so names sort in the order versions were made.
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    name = f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"
    write(f"{root}/{name}")
    (spark.createDataFrame([(prefix, name)], "prefix string, name string").coalesce(1)
     .write.mode("append").parquet(f"{root}/{LEDGER}"))
    return f"{root}/{name}"


def finished_versions(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Folder names of all finished versions with this prefix, oldest first."""
    try:
        finished = spark.read.schema("prefix string, name string").parquet(f"{root.rstrip('/')}/{LEDGER}")
        return sorted(r[0] for r in finished.where(F.col("prefix") == prefix).select("name").collect())
    except AnalysisException:
        return []


def latest_version(spark: SparkSession, root: str, prefix: str) -> str | None:
    """Path of the newest finished version under ``root``; None if there is none."""
    root = root.rstrip("/")
    try:
        finished = spark.read.schema("prefix string, name string").parquet(f"{root}/{LEDGER}")
        newest = finished.where(F.col("prefix") == prefix).agg(F.max("name")).first()[0]
    except AnalysisException:
        return None
    return f"{root}/{newest}" if newest else None
