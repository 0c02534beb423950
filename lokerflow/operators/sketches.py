"""Approximate counts with bounded memory, for scans of the whole history.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  buffer is a few kilobytes per group whatever the data size;
* heavy hitters use the frequent-items sketch behind ``approx_top_k``,
  merged across tasks like any partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import POSTING_KEY

# Relative standard deviation of the distinct-count sketches (1%).
DEFAULT_RSD = 0.01


def pair_identity(a: str, b: str) -> F.Column:
    """A value per (a, b) pair in which NULL is a value of its own.

    The NULL flags keep (NULL, 'x') and ('x', NULL) apart once hashed.
    """
    return F.struct(F.col(a).isNull(), F.col(a), F.col(b).isNull(), F.col(b))


def approx_distinct_by(df: DataFrame, group: str, col: str, rsd: float = DEFAULT_RSD,
                       name: str = "estimate") -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per ``group``."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def approx_distinct_pairs_by(df: DataFrame, group: str, keys=POSTING_KEY,
                             rsd: float = DEFAULT_RSD, name: str = "estimate") -> DataFrame:
    """Estimated distinct key pairs per ``group``, a NULL part counting as a value."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(pair_identity(*keys), rsd).cast("double").alias(name))


def heavy_hitters(df: DataFrame, col: str, k: int = 20, min_share: float = 0.025,
                  max_items_tracked: int = 100_000) -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows, at most ``k``.

    One aggregation builds a frequent-items sketch per task, merges them and
    reads the ``k`` most frequent values with their estimated counts.  With
    ``max_items_tracked`` tracked items the count error is below about
    3.5 / max_items_tracked of all rows, far under the gap between the
    shares that must and must not be reported.
    """
    top = F.expr(f"approx_top_k({col}, {int(k)}, {int(max_items_tracked)})")
    summary = df.where(F.col(col).isNotNull()).agg(
        top.alias("top"), F.count(F.lit(1)).alias("total"))
    items = summary.select(F.explode("top").alias("t"), "total")
    return (items.select(F.col("t.item").alias(col), F.col("t.count").cast("double").alias("est_rows"),
                         "total")
            .where(F.col("est_rows") >= F.lit(min_share) * F.col("total"))
            .drop("total"))


# Quantiles reported by the salary distribution.
SALARY_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def quantiles_by(df: DataFrame, group: str, col: str, probabilities=SALARY_QUANTILES,
                 accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` per ``group`` (rank error about 1/accuracy of the rows).

    ``percentile_approx`` keeps a fixed-size summary per group and task and
    merges them, so a hot group costs no more memory than a small one.
    """
    q = F.percentile_approx(col, list(probabilities), accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    return out.select(group, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])
