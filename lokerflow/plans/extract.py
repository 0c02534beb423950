"""The extract job: stored listing and detail pages to one raw batch of postings.

Listing pages of the search are parsed into job cards, each card link is
paired with every stored fetch of its detail page, the linked detail pages are
parsed once each (the others are not parsed), and a card yields a posting when every field except the
salary is present.  The other cards go to a rejects frame with the reason.
The batch is stamped with one scrape time and written as a headed CSV.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import shared_dir
from ..functions.tokens import DEFAULT_HOST
from ..operators import extraction as X


@dataclass
class Extracted:
    postings: DataFrame
    rejects: DataFrame


def listing_fetch_time(listings: DataFrame) -> Column:
    """Latest fetch time of the chosen listing pages as 'yyyy-MM-dd HH:mm:ss' (a scalar)."""
    return F.date_format(listings.agg(F.max("fetched_at")).scalar(), "yyyy-MM-dd HH:mm:ss")


def extract_postings(pages: DataFrame, keyword: str = "", host: str = DEFAULT_HOST,
                     scraped_at: str | None = None) -> Extracted:
    """Raw postings and rejects of one extract run over the stored pages.

    ``scraped_at`` stamps the whole batch; without it the batch takes the
    latest fetch time of its listing pages, the moment the run saw them.
    """
    shared_dir(pages.sparkSession)
    listings = X.listing_pages(pages, keyword, host)
    # Each parse runs once per run: the cards and the paired detail fields feed
    # both the postings and the rejects, so they are checkpointed after parsing.
    cards = X.job_cards(listings).checkpoint(eager=True)
    followed = X.follow_links(X.card_links(cards), pages).checkpoint(eager=True)
    paired = X.follow_with_fields(followed, pages).checkpoint(eager=True)
    stamp = F.lit(scraped_at) if scraped_at is not None else listing_fetch_time(listings)
    postings = X.complete_postings(paired, stamp)
    return Extracted(postings, X.rejects(cards, pages, paired))
