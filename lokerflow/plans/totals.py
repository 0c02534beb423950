"""Stored totals of the postings table, renewed after a load for the dates it touched.

Totals are kept per date, and per date, province and category.  Every renewal
writes a new version that holds only the dates it recounted; readers take each date from the newest
version that has it.  The dates of a load are noted before its postings are written, so a load
that stopped on the way is made up for by the next renewal.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_postings
from ..sources.versions import finished_versions, write_version

TOTALS_SCHEMA = ("posting_date date, prov string, classification string, per_place boolean, total_postings long, "
                 "total_job_titles long, total_companies long, avg_salary double, version string")


def count_totals(postings: DataFrame) -> DataFrame:
    """Totals of every date, and (``per_place``) of every date, province and category, in one pass."""
    place = ["prov", "classification"]
    grouped = postings.groupingSets([["posting_date"], ["posting_date", *place]], "posting_date", *place)
    return grouped.agg(
        (F.grouping("prov") == 0).alias("per_place"), F.count(F.lit(1)).alias("total_postings"),
        F.count("job_titles").alias("total_job_titles"), F.countDistinct("company").alias("total_companies"),
        F.avg("avg_salary").alias("avg_salary"))


def _on(dates: list) -> Column:
    """Rows of the given dates; a plain filter on the partition column, so other dates are not read."""
    known = [F.lit(str(d)).cast("date") for d in dates if d is not None]
    tests = ([F.col("posting_date").isin(known)] if known else []) + (
        [F.col("posting_date").isNull()] if None in dates else [])
    return reduce(or_, tests, F.lit(False))


def note_dates(added: DataFrame, totals_root: str) -> None:
    """Note the dates of postings that are about to be written."""
    write_version(added.sparkSession, totals_root, "touched", added.select("posting_date").distinct().write.parquet)


def renew_totals(spark: SparkSession, postings_path: str, totals_root: str) -> list:
    """Recount the dates noted since the last renewal; the first time, all dates.

    Returns the recounted dates; None stands for postings without a date.  Without noted dates nothing happens.
    """
    versions = finished_versions(spark, totals_root, "totals")
    postings = read_postings(spark, postings_path)
    if versions:
        last = versions[-1].removeprefix("totals-")
        noted = [f"{totals_root}/{v}" for v in finished_versions(spark, totals_root, "touched")
                 if v.removeprefix("touched-") > last]
        # At most a row per calendar day.
        dates = [r[0] for r in spark.read.schema("posting_date date").parquet(*noted).distinct().collect()] if noted else []
        if not dates:
            return []
        postings = postings.where(_on(dates))
    path = write_version(spark, totals_root, "totals", count_totals(postings).write.parquet)
    return dates if versions else [r[0] for r in spark.read.parquet(path).select("posting_date").distinct().collect()]


def read_totals(spark: SparkSession, totals_root: str, per_place: bool = False) -> DataFrame:
    """The present totals per date, or per date, province and category."""
    versions = finished_versions(spark, totals_root, "totals")
    columns = ["posting_date", *(["prov", "classification"] if per_place else []), "total_postings", "total_job_titles",
               "total_companies", "avg_salary"]
    if not versions:
        return spark.createDataFrame([], TOTALS_SCHEMA).select(*columns)
    schema = TOTALS_SCHEMA.removesuffix(", version string")
    rows = reduce(DataFrame.unionByName, [
        spark.read.schema(schema).parquet(f"{totals_root}/{v}").withColumn("version", F.lit(v)) for v in versions])
    newest = rows.where("NOT per_place").groupBy(F.col("posting_date").alias("day")).agg(F.max("version").alias("newest"))
    return (rows.where(F.col("per_place") == per_place)
            .join(newest, F.col("posting_date").eqNullSafe(F.col("day")) & (F.col("version") == F.col("newest")))
            .select(*columns))
