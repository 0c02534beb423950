"""The page stream with bounded state: cards and detail pages wait for each other for a limited time.

Everything about one link meets in one group.  New cards are paired with all waiting pages and new pages with
all waiting cards, so each pair is written once.  When nothing new has come for ``wait``, what waits is moved out of
the state to the parked rows of the output.  A partner that arrives later is parked in its turn, and
:func:`all_postings` pairs parked rows that were never in the state together.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.tokens import DEFAULT_HOST
from ..operators import extraction as X
from ..schemas import RAW_COLUMNS
from .page_stream import card_links_of, complete_details_of, pages_stream

# Ship the processor to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = [c for c in RAW_COLUMNS if c != "scraped_at"]
_PAGE = StructType([StructField(c, StringType()) for c in FIELDS])
ROLES = ("posting", "card", "page")
# ``stay`` names the time that a parked row spent in the state together with others.
WAITING_SCHEMA = StructType([*(StructField(c, StringType()) for c in ("role", "link", "stay")), *_PAGE.fields])


def _row(role: str, link: str, stay: str | None, page) -> Row:
    return Row(role=role, link=link, stay=stay, **dict(zip(FIELDS, page)))


class Pairing(StatefulProcessor):
    """Pairs the cards and pages of one link, and parks them after ``wait_ms`` without news."""

    def __init__(self, wait_ms: int) -> None:
        self.wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.cards = handle.getValueState("cards", StructType().add("n", "long"))
        self.pages = handle.getListState("pages", _PAGE)

    def _waiting(self) -> tuple[int, list[tuple]]:
        cards = self.cards.get() if self.cards.exists() else None
        return (cards[0] if cards else 0), [tuple(p) for p in self.pages.get()] if self.pages.exists() else []

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        cards, pages = self._waiting()
        new_cards, new_pages = 0, []
        for row in rows:
            if row["role"] == "card":
                new_cards += 1
            else:
                new_pages.append(tuple(row[c] for c in FIELDS))
        for count, some in ((new_cards, pages), (cards + new_cards, new_pages)):
            for page in some:
                for _ in range(count):
                    yield _row("posting", key[0], None, page)
        if new_cards:
            self.cards.update((cards + new_cards,))
        if new_pages:
            self.pages.appendList(new_pages)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.wait_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        cards, pages = self._waiting()
        stay = uuid.uuid4().hex
        for _ in range(cards):
            yield _row("card", key[0], stay, [None] * len(FIELDS))
        for page in pages:
            yield _row("page", key[0], stay, page)
        self.cards.clear()
        self.pages.clear()

    def close(self) -> None:
        pass


def start_waiting_extraction(spark: SparkSession, source_path: str, output_path: str, checkpoint_path: str,
                             wait_ms: int, keyword: str = "", host: str = DEFAULT_HOST,
                             files_per_batch: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start the extraction into a Parquet folder with the roles posting, card and page.

    Needs the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).  With ``available_now``, set
    ``spark.sql.streaming.noDataMicroBatches.enabled`` to false, or the run waits for timers without end.
    """
    pages = pages_stream(spark, source_path, files_per_batch)
    none = [F.lit(None).cast("string").alias(c) for c in FIELDS]
    cards = card_links_of(pages, keyword, host).select(F.lit("card").alias("role"), "link", *none)
    details = complete_details_of(pages).select(F.lit("page").alias("role"), F.col("url").alias("link"), *FIELDS)
    paired = cards.unionByName(details).groupBy("link").transformWithState(
        Pairing(wait_ms), WAITING_SCHEMA, "append", "processingTime")
    writer = (paired.writeStream.format("parquet").outputMode("append").partitionBy("role")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def all_postings(spark: SparkSession, output_path: str, scraped_at: str) -> DataFrame:
    """The postings written so far, and those of parked cards and pages that missed each other."""
    rows = spark.read.schema(WAITING_SCHEMA).parquet(output_path)
    written, cards, pages = (rows.where(F.col("role") == role) for role in ROLES)
    missed = pages.join(cards.select("link", F.col("stay").alias("card_stay")), "link").where("stay <> card_stay")
    both = written.select(*FIELDS).unionByName(missed.select(*FIELDS))
    return X.complete_postings(both, F.lit(scraped_at))
