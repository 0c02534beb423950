"""Cleaning, de-duplication and key joins of the daily load.

All steps are DataFrame -> DataFrame transformations.  The shuffles are
chosen for skewed inputs: the newest row per key is picked with an aggregate
that reduces every task's rows before the shuffle, instead of bringing whole
key groups together, and the new-key test never shuffles the history table
when the day's keys are provably small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..config import DEFAULT_BROADCAST_ROWS, broadcast_if_small, is_small
from ..functions import parsing as P
from ..functions.tokens import NA_TOKENS, NOISE_TERMS
from ..schemas import POSTING_COLUMNS, POSTING_KEY


def nulls_from_tokens(df: DataFrame, cols: Iterable[str] | None = None,
                      tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Turn '' and missing-value tokens into NULL in the string columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    cols = set(cols)
    tokens = list(tokens)
    return df.select([
        P.null_if_token(F.col(f.name), tokens).alias(f.name) if f.name in cols else F.col(f.name)
        for f in df.schema.fields
    ])


def parse_staged(staged: DataFrame) -> DataFrame:
    """Add the parsed columns of a staged row next to its raw columns.

    Adds posting_date, city, prov (aliased, before defaulting), category,
    min/max/avg salary, cleaned qualifications and the noise flag.
    """
    city, prov = P.location_parts("location")
    lo, hi = P.salary_min("salary"), P.salary_max("salary")
    cleaned = P.clean_text("qualifications")
    return (staged
            .withColumn("posting_date", P.posting_date("scraped_at", "dates"))
            .withColumn("city", city)
            .withColumn("prov", prov)
            .withColumn("category", P.extract_category("classification"))
            .withColumn("min_salary", lo)
            .withColumn("max_salary", hi)
            .withColumn("avg_salary", P.salary_midpoint("min_salary", "max_salary"))
            .withColumn("cleaned", cleaned)
            .withColumn("is_noise", P.is_noise("cleaned")))


def drop_noise(df: DataFrame, col: str = "qualifications",
               terms: Iterable[str] = NOISE_TERMS) -> DataFrame:
    """Drop rows whose cleaned text is NULL or contains a noise term."""
    return df.where(~P.is_noise(P.clean_text(col), terms))


def latest_per_key(df: DataFrame, keys: Sequence[str] = POSTING_KEY,
                   order: str = "posting_date", carry: Sequence[str] | None = None,
                   first_of: str | None = None) -> DataFrame:
    """Keep one row per key: the greatest ``order`` value, NULL counting as latest.

    NULL key parts group together.  Ties are broken by the carried columns
    themselves, so the result is total and does not depend on partitioning.
    With ``first_of`` (e.g. ``load_date``) the row is picked from the
    smallest value of that column first, which replays days in ascending
    order in one pass.

    The choice is a max over a struct, so Spark aggregates partially on the
    map side and a hot key never sends all its rows to one task.
    """
    carry = [c for c in (carry or df.columns) if c not in keys]
    rank: list[Column] = []
    if first_of is not None:
        rank.append((-F.unix_date(F.col(first_of))).alias("_first"))
    rank += [F.col(order).isNull().alias("_null_is_latest")]
    rank += [F.col(c).alias(c) for c in [order] + [c for c in carry if c != order]]
    best = F.max(F.struct(*rank)).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry]))


def known_keys(postings: DataFrame, keys: Sequence[str] = POSTING_KEY) -> DataFrame:
    """Distinct key pairs of the postings table (NULL equal to NULL)."""
    return postings.select(*keys).distinct()


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        cond = c if cond is None else cond & c
    return cond


def only_new(batch: DataFrame, postings: DataFrame, keys: Sequence[str] = POSTING_KEY,
             null_safe: bool = False, batch_rows: int | None = None,
             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``batch`` whose key the postings table does not hold.

    A stored key whose title is '' never blocks a row.  Without
    ``null_safe`` a NULL key part matches nothing.

    When the batch is small (``batch_rows`` is an upper bound on its rows,
    e.g. the staging partition's row count, and its keys are measured), its keys are
    broadcast to filter the stored keys where they lie, so the history
    table is scanned but never shuffled; the few stored matches are then
    broadcast back for the anti join.  Otherwise a plain anti join lets the
    planner shuffle both sides.
    """
    stored = postings.select(*keys).where(F.coalesce(F.col(keys[0]), F.lit("x")) != "")
    batch_keys = batch.select(*keys).distinct()
    if batch_rows is not None and batch_rows <= max_broadcast_rows and is_small(batch_keys, max_broadcast_rows):
        bk = F.broadcast(batch_keys)
        hits = stored.join(bk, _key_condition(stored, bk, keys, null_safe), "left_semi").distinct()
        # hits holds at most one row per batch key, so it is no larger than the measured keys.
        hits = F.broadcast(hits)
        return batch.join(hits, _key_condition(batch, hits, keys, null_safe), "left_anti")
    return batch.join(stored, _key_condition(batch, stored, keys, null_safe), "left_anti")


def attach_geo(df: DataFrame, geo: DataFrame, prov_col: str = "prov",
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join province coordinates (geo_lat, geo_long) on exact name."""
    g = geo.select(F.col("name").alias("_geo_name"), F.col("lat").alias("geo_lat"),
                   F.col("long").alias("geo_long"))
    g = broadcast_if_small(g, max_broadcast_rows)
    return df.join(g, df[prov_col] == g["_geo_name"], "left").drop("_geo_name")


def select_postings(df: DataFrame) -> DataFrame:
    """Project the 13 postings columns in table order."""
    return df.select(*POSTING_COLUMNS)


def finish_postings(df: DataFrame) -> DataFrame:
    """Final columns of a postings row from a parsed, geo-tagged row."""
    return df.select(
        "job_titles", "type_work", "city",
        P.default_province("prov").alias("prov"),
        P.default_coordinate("geo_lat").alias("lat"),
        P.default_coordinate("geo_long").alias("long"),
        F.col("category").alias("classification"),
        "company", "min_salary", "max_salary", "avg_salary",
        F.col("cleaned").alias("qualifications"),
        "posting_date",
    )
