"""Data-quality audits of the staging and postings tables.

Each audit is one grouped aggregate (or two stacked ones) with conditional
counts, so the whole staging table is read once per audit and the
shuffle carries pre-aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..functions.tokens import AGE_UNIT_SECONDS, NA_TOKENS
from ..schemas import POSTING_KEY, RAW_COLUMNS


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def staging_parse_audit(staged: DataFrame) -> DataFrame:
    """Per staging day: rows whose date, salary, text or place will not parse."""
    unit = P.age_unit("dates")
    _, prov = P.location_parts("location")
    lo, hi = P.salary_min("salary"), P.salary_max("salary")
    return staged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_if(~F.coalesce(unit.isin(list(AGE_UNIT_SECONDS)), F.lit(False))).alias("unknown_age"),
        _count_if(F.col("salary").isNull()).alias("no_salary"),
        _count_if(F.col("salary").isNotNull() & (lo == 0) & (hi == 0)).alias("salary_unread"),
        _count_if(P.is_noise(P.clean_text("qualifications"))).alias("noise"),
        _count_if(prov.isNull() | (prov == "")).alias("no_province"),
    )


def rerun_duplicates(staged: DataFrame) -> DataFrame:
    """Per staging day: rows, distinct whole rows and the rows repeating them."""
    per_row = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("load_date")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows")))


def scrape_date(scraped_at) -> F.Column:
    """Date in the first ten characters of the scrape time; NULL when invalid."""
    return F.try_to_date(F.substring(F.col(scraped_at), 1, 10), "yyyy-MM-dd")


def late_rows(staged: DataFrame) -> DataFrame:
    """Rows filed under a staging day other than their scrape day, counted per pair of days."""
    with_day = staged.select("load_date", scrape_date("scraped_at").alias("scrape_date"))
    late = with_day.where(F.col("scrape_date").isNull() | (F.col("scrape_date") != F.col("load_date")))
    return late.groupBy("load_date", "scrape_date").agg(F.count(F.lit(1)).alias("row_count"))


def blocked_reposts(staged: DataFrame, postings: DataFrame) -> DataFrame:
    """Staged pairs already stored: staged rows, first staging day, stored date.

    Both sides are aggregated to one row per pair before the join.
    """
    k = POSTING_KEY
    present = F.col(k[0]).isNotNull() & F.col(k[1]).isNotNull()
    staged_pairs = staged.where(present).groupBy(*k).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.min("load_date").alias("first_load_date"))
    stored_pairs = postings.where(present).groupBy(*k).agg(F.max("posting_date").alias("stored_date"))
    return staged_pairs.join(stored_pairs, list(k), "inner").select(
        *k, "staged_rows", "first_load_date", "stored_date")


def overwrite_loss(new_rows: DataFrame, postings: DataFrame) -> DataFrame:
    """Per date of the new rows: new rows and stored rows a date overwrite would drop."""
    new_counts = new_rows.groupBy("posting_date").agg(F.count(F.lit(1)).alias("new_rows"))
    stored = postings.groupBy("posting_date").agg(F.count(F.lit(1)).alias("stored_rows"))
    joined = new_counts.join(stored, new_counts["posting_date"].eqNullSafe(stored["posting_date"]), "left")
    return joined.select(new_counts["posting_date"], "new_rows",
                         F.coalesce(F.col("stored_rows"), F.lit(0).cast("long")).alias("lost_rows"))


def field_profile(staged: DataFrame, columns=RAW_COLUMNS, tokens=NA_TOKENS) -> DataFrame:
    """Per staging day and raw column: rows, NULLs, empty strings and other missing-value tokens.

    One pass with conditional counts per column, then the small per-day
    result is unpivoted to one row per (day, column).
    """
    other = [t for t in tokens if t != ""]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in columns:
        col = F.col(c)
        aggs += [_count_if(col.isNull()).alias(f"{c}__null"),
                 _count_if(col == "").alias(f"{c}__empty"),
                 _count_if(col.isin(other)).alias(f"{c}__token")]
    wide = staged.groupBy("load_date").agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__null`, `{c}__empty`, `{c}__token`" for c in columns)
    return wide.select("load_date", "row_count", F.expr(
        f"stack({len(columns)}, {parts}) AS (column_name, null_count, empty_count, token_count)"))
