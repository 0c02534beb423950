"""The scheduled load: stage a raw batch, transform it, store new postings, export.

The staging and postings tables are Parquet folders partitioned by day.
New rows are computed in one plan that reads the postings table, then
checkpointed to the shared checkpoint folder so the write does not
re-read the table it is writing to and a lost executor recomputes from
the checkpoint rather than from the sources.

:func:`resume_daily_loads` replays every staged day in ascending order.
It loads several days per job (each key takes its row from its earliest
day, which is what day-by-day loading gives) and records each finished
day in a ledger, so a restart skips finished days.  Re-running a day that
was stored but not recorded adds nothing, because its keys are then
already in the postings table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..config import shared_dir
from ..functions.tokens import DEFAULT_HOST
from ..operators.cleaning import nulls_from_tokens
from ..operators.extraction import listing_pages
from ..sources.csv_files import export_postings, latest_raw_batch, read_raw_batch, write_raw_batch
from ..sources.tables import append_staging, read_postings, read_staging, write_postings
from ..sources.versions import write_version
from .extract import extract_postings
from .totals import note_dates, renew_totals
from .transform import transform_postings


@dataclass
class LoadResult:
    load_dates: list
    new_rows: int
    export_path: str | None
    added: DataFrame | None = None


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_daily_load(spark: SparkSession, raw: DataFrame, geo: DataFrame, load_date,
                   staging_path: str, postings_path: str, export_root: str | None = None,
                   mode: str = "append", null_safe: bool | None = None,
                   totals_root: str | None = None) -> LoadResult:
    """One scheduled day: stage ``raw``, transform the day, store and export.

    ``mode='append'`` (default) adds new postings under their dates and
    matches keys NULL-safely, so a rerun of the day adds nothing.
    ``mode='replace_dates'`` is the legacy behaviour: the new rows
    replace whole date partitions and NULL key parts never match.
    ``totals_root`` holds stored totals (:mod:`totals`), which are then
    renewed for the dates that received postings.
    """
    if null_safe is None:
        null_safe = mode == "append"
    append_staging(nulls_from_tokens(raw), staging_path, load_date)
    day = read_staging(spark, staging_path, load_date)
    batch_rows = day.count()
    new = transform_postings(day, geo, read_postings(spark, postings_path),
                             null_safe=null_safe, batch_rows=batch_rows)
    new = _materialize(new)
    n = new.count()
    if totals_root:
        note_dates(new, totals_root)
    write_postings(new, postings_path, mode)
    if totals_root:
        renew_totals(spark, postings_path, totals_root)
    export = export_postings(read_postings(spark, postings_path), export_root) if export_root else None
    return LoadResult([load_date], n, export, new)


def scrape_to_postings(pages: DataFrame, geo: DataFrame, batch_root: str, staging_path: str, postings_path: str,
                       export_root: str, keyword: str = "", host: str = DEFAULT_HOST) -> LoadResult | None:
    """One scheduled day from stored web pages to new postings and the dashboard's export.

    Extracts a raw batch, sets the cards that yield no posting aside with the
    reason (as JSON beside the batch), and loads the newest finished batch for the day on which
    its listing pages were fetched.  Without a listing page there is nothing
    to do and None is returned.
    """
    spark = pages.sparkSession
    fetched = listing_pages(pages, keyword, host).agg(F.max("fetched_at")).first()[0]
    if fetched is None:
        return None
    run = extract_postings(pages, keyword, host, f"{fetched:%Y-%m-%d %H:%M:%S}")
    write_version(spark, batch_root, "rejects", run.rejects.write.json)
    write_raw_batch(run.postings, batch_root)
    batch = read_raw_batch(spark, latest_raw_batch(spark, batch_root))
    return run_daily_load(spark, batch, geo, fetched.date(), staging_path, postings_path, export_root)


def _ledger_dates(spark: SparkSession, ledger_path: str) -> set:
    try:
        return {r[0] for r in spark.read.parquet(ledger_path).select("load_date").distinct().collect()}
    except AnalysisException:
        return set()


def _record(spark: SparkSession, ledger_path: str, days: Sequence) -> None:
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(d, stamp) for d in days]
    (spark.createDataFrame(rows, "load_date date, finished_at timestamp_ntz")
     .coalesce(1).write.mode("append").parquet(ledger_path))


def resume_daily_loads(spark: SparkSession, staged: DataFrame, geo: DataFrame,
                       postings_path: str, ledger_path: str, export_root: str | None = None,
                       days_per_job: int = 31, stop_after_jobs: int | None = None) -> LoadResult:
    """Load every staged day not yet recorded in the ledger, in ascending order.

    ``staged`` is the staging table (all days).  Days are loaded
    ``days_per_job`` at a time.  ``stop_after_jobs`` stops early, as an
    interrupted run would; calling again resumes.
    """
    all_days = sorted(r[0] for r in staged.select("load_date").distinct().collect() if r[0] is not None)
    done = _ledger_dates(spark, ledger_path)
    pending = [d for d in all_days if d not in done]
    total, jobs = 0, 0
    finished: list = []
    for start in range(0, len(pending), days_per_job):
        if stop_after_jobs is not None and jobs >= stop_after_jobs:
            break
        days = pending[start:start + days_per_job]
        rows = nulls_from_tokens(staged.where(F.col("load_date").isin(days)))
        batch_rows = rows.count()
        new = transform_postings(rows, geo, read_postings(spark, postings_path), null_safe=True,
                                 batch_rows=batch_rows, first_of="load_date")
        new = _materialize(new)
        total += new.count()
        write_postings(new, postings_path, "append")
        _record(spark, ledger_path, days)
        finished += days
        jobs += 1
    export = None
    if export_root and (not pending or finished == pending):
        export = export_postings(read_postings(spark, postings_path), export_root)
    return LoadResult(finished, total, export)
