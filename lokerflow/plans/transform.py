"""The transform of the daily load: staged rows to new postings rows.

One lazy plan: parse every staged field with built-in expressions, drop
noise, keep the newest row per (job_titles, company), drop keys the
postings table already holds, attach province coordinates and project
the 13 postings columns.  Its only shuffle is the per-key aggregate;
the history is filtered by broadcast keys and the geo table is a
broadcast dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..config import DEFAULT_BROADCAST_ROWS
from ..operators import cleaning as C

# Columns of a parsed staged row that the postings row is built from.
_PARSED = ["posting_date", "type_work", "city", "prov", "category",
           "min_salary", "max_salary", "avg_salary", "cleaned"]


def latest_clean_rows(staged: DataFrame, first_of: str | None = None,
                      extra: list[str] | None = None) -> DataFrame:
    """Noise-free staged rows reduced to the newest row per posting key."""
    parsed = C.parse_staged(staged).where("NOT is_noise")
    carry = _PARSED + [c for c in (extra or []) if c not in _PARSED]
    return C.latest_per_key(parsed, carry=carry, first_of=first_of)


def transform_postings(staged: DataFrame, geo: DataFrame, postings: DataFrame,
                       null_safe: bool = False, batch_rows: int | None = None,
                       first_of: str | None = None,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """New, cleaned, geo-tagged postings rows of a staged batch.

    ``staged`` is usually one staging partition.  With ``first_of='load_date'``
    it may span several days, and each key takes its row from its earliest
    day, exactly as loading the days one after another would.
    ``batch_rows`` is an upper bound on the staged rows; when it is below
    ``max_broadcast_rows`` the key test runs without shuffling history.
    """
    # Both steps work per key, so reposts of stored postings can go before anything is parsed.
    unseen = C.only_new(staged, postings, null_safe=null_safe, batch_rows=batch_rows,
                        max_broadcast_rows=max_broadcast_rows)
    new = latest_clean_rows(unseen, first_of=first_of)
    return C.finish_postings(C.attach_geo(new, geo, max_broadcast_rows=max_broadcast_rows))
