"""Repairs of the postings table: one row per posting, present values, real provinces, one name per company."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import broadcast_if_small, shared_dir
from ..functions import parsing as P
from ..schemas import POSTING_COLUMNS, POSTING_KEY
from ..sources.tables import write_postings
from ..sources.versions import write_version
from .cleaning import attach_geo, finish_postings, latest_per_key, nulls_from_tokens, parse_staged


def company_name_variants(postings: DataFrame) -> DataFrame:
    """Every stored spelling with its company's most frequent one.

    Spellings are one company when they differ only in case and white space.
    """
    spellings = postings.where("company IS NOT NULL").groupBy("company").agg(F.count(F.lit(1)).alias("row_count"))
    plain = F.trim(F.lower(F.regexp_replace("company", r"\p{IsWhite_Space}+", " ")))
    same = Window.partitionBy("plain")
    best = F.max(F.struct("row_count", "company")).over(same)
    return spellings.withColumn("plain", plain).select(
        "company", best["company"].alias("main_name"), "row_count", F.sum("row_count").over(same).alias("company_rows"))


def place_unknown_provinces(postings: DataFrame, geo: DataFrame) -> DataFrame:
    """A province for stored places that the province table does not know.

    The stored province is looked up first, then the city.  A name that is a
    province stands for itself; otherwise it means the province that most
    placed postings give for a city of that name, if one leads.
    """
    names = geo.select(F.col("name").alias("clue"), F.col("name").alias("means")).distinct()
    places = postings.groupBy("city", "prov").agg(F.count(F.lit(1)).alias("job_count"))
    known = places.join(names, F.col("prov") == F.col("clue"), "left")
    votes = known.where("clue IS NOT NULL AND city IS NOT NULL").select("city", "prov", "job_count")
    most = votes.groupBy("city").agg(F.max("job_count").alias("most"))
    leaders = (votes.join(most, "city").where("job_count = most")
               .groupBy("city").agg(F.count(F.lit(1)).alias("leaders"), F.max("prov").alias("means"))
               .where("leaders = 1").select(F.col("city").alias("clue"), "means"))
    meaning = names.unionByName(leaders.join(names, "clue", "left_anti"))
    by_prov, by_name = (meaning.toDF(f"{n}_clue", f"{n}_means") for n in ("prov", "city"))
    return (known.where("clue IS NULL").drop("clue", "means")
            .join(by_prov, F.col("prov") == F.col("prov_clue"), "left")
            .join(by_name, F.col("city") == F.col("city_clue"), "left")
            .select("city", "prov", F.coalesce("prov_means", "city_means").alias("new_prov"), "job_count"))


@dataclass
class Repaired:
    postings_path: str
    removed_path: str


def _write_table(postings: DataFrame, root: str) -> str:
    """A new version of the whole table, in its date partitions."""
    return write_version(postings.sparkSession, root, "postings", lambda path: write_postings(postings, path))


def repair_postings(postings: DataFrame, geo: DataFrame, root: str) -> Repaired:
    """Write the table anew with one row per posting and the present coordinates.

    The newest row of each (title, company) pair stays.  The new table, in its
    date partitions, and the removed rows are new versions under ``root``; the
    old table is left as it is, whatever happens on the way.
    """
    spark = postings.sparkSession
    shared_dir(spark)
    rows = postings.select(*POSTING_COLUMNS)
    kept = latest_per_key(rows).select(*POSTING_COLUMNS).checkpoint(eager=True)
    placed = (attach_geo(kept, geo).withColumn("lat", P.default_coordinate("geo_lat"))
              .withColumn("long", P.default_coordinate("geo_long")).select(*POSTING_COLUMNS))
    removed = write_version(spark, root, "removed", rows.exceptAll(kept).write.parquet)
    return Repaired(_write_table(placed, root), removed)


@dataclass
class Updated:
    postings_path: str
    replaced_path: str


def newest_scrapes(staged: DataFrame, geo: DataFrame) -> DataFrame:
    """Postings rows made from each pair's last scrape; ``posting_date`` is the day of that scrape.

    Noise, rows without a title or company and unreadable scrape times are left out.
    """
    rows = nulls_from_tokens(staged).where("job_titles IS NOT NULL AND company IS NOT NULL")
    parsed = parse_staged(rows).where("NOT is_noise").withColumn("scraped", P.scrape_timestamp("scraped_at")).where(
        "scraped IS NOT NULL")
    newest = latest_per_key(parsed, order="scraped", carry=[
        "scraped", "type_work", "city", "prov", "category", "min_salary", "max_salary", "avg_salary", "cleaned"])
    return finish_postings(attach_geo(newest.withColumn("posting_date", F.to_date("scraped")), geo))


def update_postings(postings: DataFrame, staged: DataFrame, geo: DataFrame, root: str) -> Updated:
    """Write the table anew with the values of each posting's last scrape, where that is later than its date.

    Title, company and date of a posting stay, and so do postings that were not scraped again; rows are neither added
    nor lost.  The new table, in its date partitions, and the old form of every changed row are
    new versions under ``root``.  The old table is left as it is, so a run that stops half-way does no harm, and a second
    run over the same staging changes nothing.
    """
    spark = postings.sparkSession
    shared_dir(spark)
    fixed = [*POSTING_KEY, "posting_date"]
    values = [c for c in POSTING_COLUMNS if c not in fixed]
    known = postings.select(*POSTING_KEY).distinct()
    scraped = newest_scrapes(staged, geo).join(known, POSTING_KEY, "left_semi").select(
        *POSTING_KEY, F.col("posting_date").alias("seen"), F.struct(*values).alias("new")).checkpoint(eager=True)
    later = F.col("posting_date").isNull() | (F.col("seen") > F.col("posting_date"))
    both = postings.select(*POSTING_COLUMNS).join(broadcast_if_small(scraped), POSTING_KEY, "left").withColumn(
        "changes", F.coalesce(F.col("seen").isNotNull() & later & ~F.col("new").eqNullSafe(F.struct(*values)), F.lit(False)))
    replaced = write_version(spark, root, "replaced", both.where("changes").select(*POSTING_COLUMNS).write.parquet)
    updated = both.select(*[F.when(F.col("changes"), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in values
                            else F.col(c) for c in POSTING_COLUMNS])
    return Updated(_write_table(updated, root), replaced)
