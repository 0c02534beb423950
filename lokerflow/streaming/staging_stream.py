"""Continuous staging load: staged rows arriving as files become postings.

Each micro-batch is loaded like a daily batch (missing-value tokens made
NULL, noise dropped, newest row per key, keys matched NULL-safely against
the postings table, appended by posting date).  A batch holding several
staging days takes each key's row from its earliest day, so feeding whole
days in ascending order gives what day-by-day loading gives.

Progress is kept in the query's checkpoint.  A micro-batch that is
replayed after a failure adds nothing it already added, because its keys
are then found in the postings table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_BROADCAST_ROWS, shared_dir
from ..operators.cleaning import nulls_from_tokens
from ..plans.transform import transform_postings
from ..schemas import POSTING_COLUMNS, STAGING_SCHEMA
from ..sources.tables import read_postings, write_postings


def staged_stream(spark: SparkSession, source_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Staged rows (staging schema) from Parquet files as they land under ``source_path``."""
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path).select(*STAGING_SCHEMA.fieldNames())


def load_batch(batch: DataFrame, geo: DataFrame, postings_path: str,
               also_known: Sequence[DataFrame] = (),
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> int:
    """Load one micro-batch of staged rows into the postings table; returns rows added."""
    spark = batch.sparkSession
    rows = nulls_from_tokens(batch)
    known = read_postings(spark, postings_path).select(*POSTING_COLUMNS)
    for extra in also_known:
        known = known.unionByName(extra.select(*POSTING_COLUMNS))
    n_rows = rows.count()
    if n_rows == 0:
        return 0
    new = transform_postings(rows, geo, known, null_safe=True, batch_rows=n_rows, first_of="load_date",
                             max_broadcast_rows=max_broadcast_rows)
    shared_dir(spark)
    new = new.checkpoint(eager=True)
    added = new.count()
    if added:
        write_postings(new, postings_path, "append")
    return added


def start_staging_load(stream: DataFrame, geo: DataFrame, postings_path: str, checkpoint_path: str,
                       also_known: Sequence[DataFrame] = (), available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the continuous load.

    ``also_known`` are postings stored elsewhere whose keys also block new
    rows (for example a base table the stream's own table extends).
    ``available_now`` processes what has arrived and stops.
    """
    writer = (stream.writeStream
              .foreachBatch(lambda df, _id: load_batch(df, geo, postings_path, also_known))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
