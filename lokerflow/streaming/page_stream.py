"""Continuous extraction: postings from fetched pages as they arrive, in any order.

Two file streams read the same landing folder: one turns listing pages
into job cards, the other turns every fetched page into detail fields.
A stream-stream inner join on the card link and the page URL pairs them;
its state store keeps cards whose detail page has not arrived yet (and
detail pages whose cards have not), so arrival order does not matter.
Complete pairs go to a Parquet file sink, which with the checkpoint
writes each posting exactly once across restarts.

Nothing complete is ever dropped from the join state, so a card waits for its
detail page however late it arrives.  Pages that lack a required field, among
them all listing pages, can never become postings and stay out of the state.
:mod:`waiting_pages` bounds the state by time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.tokens import DEFAULT_HOST
from ..operators import extraction as X
from ..operators import html_parse
from ..schemas import PAGES_SCHEMA, RAW_COLUMNS

DETAIL_URL_SCHEMA = X.DETAIL_SCHEMA + ", url string"


def pages_stream(spark: SparkSession, source_path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path).select("page_id", "url", "html")


def card_links_of(pages: DataFrame, keyword: str = "", host: str = DEFAULT_HOST) -> DataFrame:
    """Links of the job cards on the listing pages of a pages stream."""
    listings = pages.where((F.col("url") == F.lit(X.listing_url(keyword, host))) & F.col("html").isNotNull())
    return X.card_links(listings.select("page_id", "url", "html")
                        .mapInArrow(html_parse.card_batches, X.CARD_SCHEMA)) \
        .select(F.col("page_id").alias("card_page_id"), "pos", "link")


def complete_details_of(pages: DataFrame) -> DataFrame:
    """Fields and URL of the pages that hold all required fields."""
    return X.with_qualifications(pages.where(F.col("html").isNotNull()).select("page_id", "url", "html").mapInArrow(
        html_parse.detail_url_batches, DETAIL_URL_SCHEMA)).dropna(subset=X.REQUIRED_FIELDS)


def streaming_postings(cards_src: DataFrame, details_src: DataFrame, scraped_at: str,
                       keyword: str = "", host: str = DEFAULT_HOST) -> DataFrame:
    """Complete postings of a pages stream, as raw batch rows."""
    links, details = card_links_of(cards_src, keyword, host), complete_details_of(details_src)
    paired = links.join(details, links["link"] == details["url"], "inner")
    return X.complete_postings(paired, F.lit(scraped_at))


def start_page_extraction(spark: SparkSession, source_path: str, output_path: str, checkpoint_path: str,
                          scraped_at: str, keyword: str = "", host: str = DEFAULT_HOST,
                          files_per_batch: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start the continuous extraction into a Parquet folder of raw batch rows."""
    out = streaming_postings(pages_stream(spark, source_path, files_per_batch),
                             pages_stream(spark, source_path, files_per_batch),
                             scraped_at, keyword, host).select(*RAW_COLUMNS)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
