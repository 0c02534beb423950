"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..config import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage like a checkpoint, so a lost executor costs no earlier
    step, but computes the rows only once, and the planner knows their size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
