"""Dashboard reports over the postings table.

A report starts from the *report rows*: the postings rows that a
selection of provinces, categories and a salary range keeps, after
missing-value tokens have become NULL.  The selection is written against
the stored columns so that Spark pushes it into the Parquet scan; the
token nulling happens in the projection after the filter.

Every report is a grouped aggregate with partial (map-side) aggregation,
so a company holding a large share of the rows costs one partial row per
task.  Results are small and ordered only where the chart needs it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from ..functions import parsing as P
from ..functions.tokens import MARKER_SCALE, NA_TOKENS
from ..operators.cleaning import nulls_from_tokens
from ..schemas import POSTING_COLUMNS


@dataclass(frozen=True)
class Selection:
    """A dashboard selection.

    ``provinces`` / ``classifications``: None selects every non-NULL value,
    an empty list selects nothing.  ``salary_lo`` / ``salary_hi``: inclusive
    bounds on ``avg_salary``; None means the bound of the data.
    """
    provinces: Sequence[str] | None = None
    classifications: Sequence[str] | None = None
    salary_lo: int | None = None
    salary_hi: int | None = None


EVERYTHING = Selection()


def _member(c: str, values: Sequence[str] | None, tokens=NA_TOKENS) -> Column:
    """Predicate on the stored column equal to membership after token nulling."""
    col = F.col(c)
    if values is None:
        return col.isNotNull() & ~col.isin(list(tokens))
    keep = [v for v in values if v is not None and v not in set(tokens)]
    return col.isin(keep) if keep else F.lit(False)


def is_selected(sel: Selection) -> Column:
    """Whether a stored row passes the province and category choices."""
    return _member("prov", sel.provinces) & _member("classification", sel.classifications)


def selected_rows(postings: DataFrame, sel: Selection = EVERYTHING) -> DataFrame:
    """Rows passing the province and category choices (salary not applied)."""
    rows = postings.where(is_selected(sel))
    return nulls_from_tokens(rows.select(*POSTING_COLUMNS))


def salary_condition(lo, hi, col: str = "avg_salary") -> Column:
    """Inclusive range; a NULL bound is the data's own bound, i.e. no limit.

    The least and greatest salary of the kept rows bound every non-NULL
    salary, so a missing bound only removes rows whose salary is NULL.
    """
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def report_rows(postings: DataFrame, sel: Selection = EVERYTHING) -> DataFrame:
    """The rows every report of a selection is computed from."""
    return selected_rows(postings, sel).where(salary_condition(sel.salary_lo, sel.salary_hi))


def facet_values(postings: DataFrame) -> DataFrame:
    """Province and category choices of the unfiltered table, sorted."""
    rows = nulls_from_tokens(postings.select("prov", "classification"), ["prov", "classification"])
    provs = rows.select(F.lit("prov").alias("facet"), F.col("prov").alias("value")).where("value IS NOT NULL")
    cats = rows.select(F.lit("classification").alias("facet"),
                       F.col("classification").alias("value")).where("value IS NOT NULL")
    return sort_by_key(provs.union(cats).distinct(), "facet", "value")


def has_rows(selected: DataFrame) -> DataFrame:
    """One row: whether any row passes; stops at the first row found."""
    return selected.select(F.lit(1).alias("one")).limit(1).agg((F.count("one") > 0).alias("has_rows"))


def salary_bounds(selected: DataFrame) -> DataFrame:
    return selected.agg(F.min("avg_salary").cast("int").alias("lo"), F.max("avg_salary").cast("int").alias("hi"))


def kpi_summary(rows: DataFrame) -> DataFrame:
    """Titled rows, distinct companies, least/greatest salary, mean midpoint."""
    return rows.agg(
        F.count("job_titles").alias("total_job_titles"),
        F.count_distinct("company").alias("total_companies"),
        F.min("min_salary").cast("int").alias("min_salary"),
        F.max("max_salary").cast("int").alias("max_salary"),
        F.avg("avg_salary").alias("avg_salary"),
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        P.money_label("min_salary").alias("min_label"),
        P.money_label("avg_salary").alias("avg_label"),
        P.money_label("max_salary").alias("max_label"),
    )


def count_by_province(rows: DataFrame) -> DataFrame:
    return rows.where("prov IS NOT NULL").groupBy("prov").agg(F.count(F.lit(1)).alias("job_count"))


def province_coordinates(rows: DataFrame) -> DataFrame:
    """Distinct (prov, lat, long) of the rows; a province stored at two places gives two."""
    return rows.where("prov IS NOT NULL").select("prov", "lat", "long").distinct()


def province_map(rows: DataFrame, scale: int = MARKER_SCALE) -> DataFrame:
    """Distinct (prov, lat, long) points, each with its province's row count.

    One aggregate by point, then the province total over the (small)
    aggregated points, instead of a join of two aggregates.
    """
    points = rows.where("prov IS NOT NULL").groupBy("prov", "lat", "long").agg(F.count(F.lit(1)).alias("n"))
    per_prov = Window.partitionBy("prov")
    return (points.withColumn("job_count", F.sum("n").over(per_prov))
            .select("prov", "lat", "long", "job_count",
                    P.marker_radius("job_count", scale).alias("radius")))


def map_center(points: DataFrame) -> DataFrame:
    return points.agg(F.avg("lat").alias("lat"), F.avg("long").alias("long"))


def daily_postings(rows: DataFrame) -> DataFrame:
    return (rows.where("posting_date IS NOT NULL").groupBy("posting_date")
            .agg(F.count(F.lit(1)).alias("total_postings"))
            .withColumn("posting_date_label", P.date_label("posting_date"))
            .transform(lambda df: sort_by_key(df, "posting_date")))


def distinct_daily_totals(daily: DataFrame) -> DataFrame:
    return daily.agg(F.count_distinct("total_postings").alias("distinct_totals"))


def peak_posting_day(daily: DataFrame) -> DataFrame:
    """Busiest day; the earliest wins a tie."""
    return daily.orderBy(F.desc("total_postings"), F.asc("posting_date")).limit(1)


def daily_by_classification(rows: DataFrame) -> DataFrame:
    return (rows.where("posting_date IS NOT NULL AND classification IS NOT NULL")
            .groupBy("posting_date", "classification").agg(F.count(F.lit(1)).alias("count")))


def column_names(values: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """The values as column names; one that another name equals, in any case, gets a number."""
    used, names = {t.lower() for t in taken}, []
    for value in values:
        name, n = value, 2
        while name.lower() in used:
            name, n = f"{value} ({n})", n + 1
        used.add(name.lower())
        names.append(name)
    return names


def classification_trend_wide(rows: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """One row per day, one count column per category, gaps 0.

    The category list fixes the output schema.  When it is not given it is
    read from the data, one row per category.  Columns bear the categories'
    names; a name that would repeat another one gets a number.
    """
    daily = daily_by_classification(rows)
    if values is None:
        values = [r[0] for r in daily.select("classification").distinct().orderBy("classification").collect()]
    wide = daily.groupBy("posting_date").pivot("classification", list(values)).agg(F.first("count"))
    places = [f"c{i}" for i in range(len(values))]  # safe to refer to, whatever the categories are called
    filled = wide.toDF("posting_date", *places).na.fill(0, subset=places).orderBy("posting_date")
    return filled.toDF("posting_date", *column_names(values, ["posting_date"]))


def sort_by_key(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending order on the given columns (facet lists, trends)."""
    return df.orderBy(*cols)


def rank_by_count(df: DataFrame, count_col: str, key: str) -> DataFrame:
    """Descending count; the key breaks ties so the order is total."""
    return df.orderBy(F.desc(count_col), F.asc(key))


def count_by_work_type(rows: DataFrame) -> DataFrame:
    """Rows per non-NULL work type."""
    return rows.where("type_work IS NOT NULL").groupBy("type_work").agg(F.count(F.lit(1)).alias("count"))


def work_type_share(rows: DataFrame) -> DataFrame:
    """Rows per work type and their percentage, two decimals, halves to even."""
    counts = count_by_work_type(rows)
    total = F.sum("count").over(Window.partitionBy())  # over a few grouped rows
    pct = F.col("count").cast("double") / total.cast("double") * 100.0
    return rank_by_count(counts.withColumn("percent", P.round_half_even_2(pct)), "count", "type_work")


def count_by_classification(rows: DataFrame) -> DataFrame:
    counts = rows.where("classification IS NOT NULL").groupBy("classification").agg(
        F.count("job_titles").alias("job_titles"))
    return rank_by_count(counts, "job_titles", "classification")


def count_by_company(rows: DataFrame) -> DataFrame:
    counts = rows.where("company IS NOT NULL").groupBy("company").agg(F.count(F.lit(1)).alias("job_count"))
    return rank_by_count(counts, "job_count", "company")


def count_by_province_classification(rows: DataFrame) -> DataFrame:
    return (rows.where("prov IS NOT NULL AND classification IS NOT NULL")
            .groupBy("prov", "classification").agg(F.count("job_titles").alias("job_titles")))


def mean_salary_by(rows: DataFrame, dim: str) -> DataFrame:
    """Mean midpoint salary (zeros included) and titled rows per value of ``dim``."""
    return (rows.where(F.col(dim).isNotNull()).groupBy(dim)
            .agg(F.avg("avg_salary").alias("avg_salary"), F.count("job_titles").alias("job_count")))


def top_paying(rows: DataFrame, dim: str, k: int = 5) -> DataFrame:
    """The ``k`` values of ``dim`` with the highest mean salary (top-k, no full sort)."""
    return (mean_salary_by(rows, dim).orderBy(F.desc("avg_salary"), F.asc(dim)).limit(k)
            .select(dim, "avg_salary"))


def preview(postings: DataFrame, n: int = 5,
            order: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows in ``order`` (default newest posting_date first, NULLs last)."""
    order = order or [F.col("posting_date").desc_nulls_last()]
    return postings.orderBy(*order).limit(n)


def key_audit(postings: DataFrame, keys: Sequence[str] = ("job_titles", "company")) -> DataFrame:
    """Keys held by two or more rows, with row and distinct-date counts.

    Two grouped steps (per key and date, then per key) instead of a
    distinct aggregate, so each step pre-aggregates on the map side.
    """
    per_date = postings.groupBy(*keys, "posting_date").agg(F.count(F.lit(1)).alias("n"))
    return (per_date.groupBy(*keys)
            .agg(F.sum("n").alias("row_count"), F.count("posting_date").alias("date_count"))
            .where("row_count >= 2"))


def provinces_without_coordinates(postings: DataFrame, geo: DataFrame,
                                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Provinces the geo table cannot place, with row counts and whether named there."""
    counts = postings.groupBy("prov").agg(F.count(F.lit(1)).alias("job_count"))
    g = geo.groupBy("name").agg(
        F.max(F.col("lat").isNotNull() & F.col("long").isNotNull()).alias("placed"))
    g = broadcast_if_small(g, max_broadcast_rows)
    joined = counts.join(g, counts["prov"] == g["name"], "left")
    return (joined.where(F.coalesce(F.col("placed"), F.lit(False)) == F.lit(False))
            .select("prov", "job_count", F.col("name").isNotNull().alias("in_geo")))
