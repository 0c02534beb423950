"""Extraction jobs over the stored pages table ``posting_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import fresh_path, shared_dir, spread_if_narrow
from ..functions.tokens import DEFAULT_HOST
from ..operators import extraction as X
from ..plans.extract import extract_postings as _extract
from ..sources.csv_files import write_raw_batch
from .common import tables


def _pages(spark, tables_dir) -> DataFrame:
    return spread_if_narrow(tables(spark, tables_dir)("posting_pages"))


def listing_links(spark: SparkSession, tables_dir: str, keyword: str = "",
                  host: str = DEFAULT_HOST) -> DataFrame:
    """Link of every job card on the stored listing pages of a search."""
    cards = X.job_cards(X.listing_pages(_pages(spark, tables_dir), keyword, host))
    return X.card_links(cards)


def follow_job_links(spark: SparkSession, tables_dir: str, keyword: str = "",
                     host: str = DEFAULT_HOST) -> DataFrame:
    """Each job card paired with every stored fetch of the page it links to."""
    pages = _pages(spark, tables_dir)
    return X.follow_links(listing_links(spark, tables_dir, keyword, host), pages)


def extract_detail_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, date text, location, work type, category, company and salary of every page."""
    return X.detail_fields(_pages(spark, tables_dir)).drop("qualifications")


def extract_qualification_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the list under the qualifications heading, joined by '; ', per page."""
    return X.detail_fields(_pages(spark, tables_dir)).select("page_id", "qualifications")


def extraction_rejects(spark: SparkSession, tables_dir: str, keyword: str = "",
                       host: str = DEFAULT_HOST) -> DataFrame:
    """Job cards that yield no posting, with the missing link, page or fields."""
    return _extract(_pages(spark, tables_dir), keyword, host).rejects


def extract_postings(spark: SparkSession, tables_dir: str, keyword: str = "",
                     host: str = DEFAULT_HOST, scraped_at: str | None = None,
                     batch_root: str | None = None) -> DataFrame:
    """The raw batch of one extract run, written as a headed CSV.

    Each run writes a new batch under ``batch_root``; the load reads the
    newest finished one, so it replaces earlier ones.  The batch is checkpointed first,
    so the file and the returned rows come from one computation and keep
    values exactly as extracted ('' stays '', which a CSV cannot tell from NULL).
    """
    run = _extract(_pages(spark, tables_dir), keyword, host, scraped_at)
    shared_dir(spark)
    batch = run.postings.checkpoint(eager=True)
    root = batch_root or fresh_path(spark, "raw-batches")
    write_raw_batch(batch, root)
    return batch


def detail_pages_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail pages that listing pages link to but that were never fetched successfully."""
    return X.detail_pages_to_fetch(_pages(spark, tables_dir))
