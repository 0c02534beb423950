"""Whole-dashboard jobs: every report of a selection, and all saved selections.

``dashboard_reports`` reads the report rows once: a single GROUPING SETS
aggregate computes the counts, salary sums and extremes of every grain
the charts need (overall, province, map point, category, company, work
type, day, day x category, province x category).  The result is small
(bounded by the number of distinct values, not rows), is checkpointed,
and each report table is a cheap projection of it.

``saved_filter_kpis`` refreshes the headline figures of every saved
selection from tiles of postings (:mod:`selection_tiles`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..config import shared_dir
from ..functions import parsing as P
from ..functions.tokens import MARKER_SCALE, NA_TOKENS
from ..operators import reports as R
from ..operators.reports import EVERYTHING, Selection
from ..operators.selection_tiles import selection_figures

DIMENSIONS = ["prov", "lat", "long", "classification", "type_work", "company", "posting_date"]

# Grains of the dashboard: name -> grouping columns.
GRAINS = {
    "overall": [],
    "province": ["prov"],
    "map_point": ["prov", "lat", "long"],
    "category": ["classification"],
    "company": ["company"],
    "work_type": ["type_work"],
    "day": ["posting_date"],
    "day_category": ["posting_date", "classification"],
    "province_category": ["prov", "classification"],
}

# Key columns of the reports that have several rows; all others hold figures.
REPORT_KEYS = {
    "report_facets": ["facet", "value"],
    "count_by_province": ["prov"],
    "province_map": ["prov", "lat", "long"],
    "daily_postings": ["posting_date"],
    "daily_by_classification": ["posting_date", "classification"],
    "work_type_share": ["type_work"],
    "count_by_classification": ["classification"],
    "count_by_company": ["company"],
    "count_by_province_classification": ["prov", "classification"],
    "mean_salary_by_company": ["company"],
    "mean_salary_by_province": ["prov"],
    "mean_salary_by_classification": ["classification"],
    "top_paying_companies": ["company"],
    "top_paying_provinces": ["prov"],
    "top_paying_classifications": ["classification"],
}


def _grain_id(cols: list[str]) -> int:
    """grouping_id() of a grouping set: bit i set when DIMENSIONS[i] is not grouped."""
    gid = 0
    n = len(DIMENSIONS)
    for i, d in enumerate(DIMENSIONS):
        if d not in cols:
            gid |= 1 << (n - 1 - i)
    return gid


def report_cube(rows: DataFrame) -> DataFrame:
    """One aggregate over the report rows for every grain, tagged with the grain name."""
    sets = [[F.col(c) for c in cols] for cols in GRAINS.values()]
    cube = rows.groupingSets(sets, *DIMENSIONS).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("job_titles").alias("n_titles"),
        F.sum(F.col("avg_salary").cast("long")).alias("salary_sum"),
        F.count("avg_salary").alias("n_salaries"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
    )
    name = None
    for grain, cols in GRAINS.items():
        cond = F.col("_gid") == _grain_id(cols)
        name = F.when(cond, F.lit(grain)) if name is None else name.when(cond, F.lit(grain))
    return cube.select(name.alias("grain"), *DIMENSIONS, "n_rows", "n_titles", "salary_sum",
                       "n_salaries", "min_salary", "max_salary")


def choice_cube(postings: DataFrame) -> DataFrame:
    """The salary range of every province and category of the whole table, which the choices are made from."""
    return postings.groupBy("prov", "classification").agg(F.min("avg_salary").alias("lo"), F.max("avg_salary").alias("hi"))


@dataclass
class Dashboard:
    cube: DataFrame
    choices: DataFrame
    sel: Selection = EVERYTHING

    def grain(self, name: str) -> DataFrame:
        return self.cube.where(F.col("grain") == name)

    def has_rows(self) -> DataFrame:
        """Whether the province and category choice leaves any posting."""
        return R.has_rows(self.choices.where(R.is_selected(self.sel)))

    def salary_bounds(self) -> DataFrame:
        """The salaries of the province and category choice, between which a range can be chosen."""
        return self.choices.where(R.is_selected(self.sel)).agg(
            F.min("lo").cast("int").alias("lo"), F.max("hi").cast("int").alias("hi"))

    def _mean(self) -> Column:
        return (F.col("salary_sum") / F.col("n_salaries")).alias("avg_salary")

    def kpi_summary(self) -> DataFrame:
        """One row even for an empty selection: counts 0, salaries NULL."""
        companies = self.grain("company").where("company IS NOT NULL").agg(F.count(F.lit(1))).scalar()
        return self.grain("overall").agg(
            F.coalesce(F.sum("n_titles"), F.lit(0)).cast("long").alias("total_job_titles"),
            companies.cast("long").alias("total_companies"),
            F.min("min_salary").cast("int").alias("min_salary"),
            F.max("max_salary").cast("int").alias("max_salary"),
            (F.sum("salary_sum") / F.sum("n_salaries")).alias("avg_salary"))

    def count_by_province(self) -> DataFrame:
        return self.grain("province").select("prov", F.col("n_rows").alias("job_count"))

    def province_map(self, scale: int = MARKER_SCALE) -> DataFrame:
        counts = self.count_by_province()
        points = self.grain("map_point").select("prov", "lat", "long")
        return points.join(counts, "prov").select(
            "prov", "lat", "long", "job_count", P.marker_radius("job_count", scale).alias("radius"))

    def map_center(self) -> DataFrame:
        return R.map_center(self.province_map())

    def daily_postings(self) -> DataFrame:
        return (self.grain("day").where("posting_date IS NOT NULL")
                .select("posting_date", F.col("n_rows").alias("total_postings"),
                        P.date_label("posting_date").alias("posting_date_label"))
                .orderBy("posting_date"))

    def daily_by_classification(self) -> DataFrame:
        return (self.grain("day_category").where("posting_date IS NOT NULL AND classification IS NOT NULL")
                .select("posting_date", "classification", F.col("n_rows").alias("count")))

    def work_type_share(self) -> DataFrame:
        counts = self.grain("work_type").where("type_work IS NOT NULL").select(
            "type_work", F.col("n_rows").alias("count"))
        total = counts.agg(F.sum("count")).scalar()
        pct = counts["count"].cast("double") / total.cast("double") * 100.0
        return counts.withColumn("percent", P.round_half_even_2(pct)).orderBy(F.desc("count"), "type_work")

    def count_by(self, grain: str, dim: str, titled: bool, name: str) -> DataFrame:
        value = "n_titles" if titled else "n_rows"
        return (self.grain(grain).where(F.col(dim).isNotNull())
                .select(dim, F.col(value).alias(name)).orderBy(F.desc(name), dim))

    def count_by_province_classification(self) -> DataFrame:
        return self.grain("province_category").select("prov", "classification",
                                                      F.col("n_titles").alias("job_titles"))

    def mean_salary_by(self, grain: str, dim: str) -> DataFrame:
        return (self.grain(grain).where(F.col(dim).isNotNull() & (F.col("n_salaries") > 0))
                .select(dim, self._mean(), F.col("n_titles").alias("job_count")))

    def top_paying(self, grain: str, dim: str, k: int = 5) -> DataFrame:
        return (self.mean_salary_by(grain, dim).orderBy(F.desc("avg_salary"), dim).limit(k)
                .select(dim, "avg_salary"))

    def figures(self) -> DataFrame:
        """Every report in one long table: ``(report, keys, figure, value, label)``.

        ``keys`` is a JSON object with the row's key columns, empty for reports
        of one row; ``figure`` names a column of the report, whose number is in
        ``value`` and whose text is in ``label``.  Reports of keys only, like the choices
        offered, have the figure ``offered``.
        """
        parts = []
        for report, table in self.tables().items():
            keys = REPORT_KEYS.get(report, [])
            key = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}) if keys else F.lit("{}")
            cells = [F.struct(F.lit(f.name).alias("figure"),
                              (F.col(f.name) if isinstance(f.dataType, NumericType) else F.lit(None))
                              .cast("double").alias("value"), F.col(f.name).cast("string").alias("label"))
                     for f in table.schema.fields if f.name not in keys]
            cells = cells or [F.struct(F.lit("offered").alias("figure"), F.lit(1.0).alias("value"), F.lit("true").alias("label"))]
            parts.append(table.select(F.lit(report).alias("report"), key.alias("keys"),
                                      F.explode(F.array(*cells)).alias("cell")).select("report", "keys", "cell.*"))
        return reduce(DataFrame.unionByName, parts)

    def tables(self) -> dict[str, DataFrame]:
        daily = self.daily_postings()
        return {
            "report_facets": R.facet_values(self.choices),
            "report_has_rows": self.has_rows(),
            "salary_bounds": self.salary_bounds(),
            "kpi_summary": self.kpi_summary(),
            "kpi_labels": R.kpi_labels(self.kpi_summary()),
            "count_by_province": self.count_by_province(),
            "province_map": self.province_map(),
            "map_center": self.map_center(),
            "daily_postings": daily,
            "distinct_daily_totals": R.distinct_daily_totals(daily),
            "peak_posting_day": R.peak_posting_day(daily),
            "daily_by_classification": self.daily_by_classification(),
            "work_type_share": self.work_type_share(),
            "count_by_classification": self.count_by("category", "classification", True, "job_titles"),
            "count_by_company": self.count_by("company", "company", False, "job_count"),
            "count_by_province_classification": self.count_by_province_classification(),
            "mean_salary_by_company": self.mean_salary_by("company", "company"),
            "mean_salary_by_province": self.mean_salary_by("province", "prov"),
            "mean_salary_by_classification": self.mean_salary_by("category", "classification"),
            "top_paying_companies": self.top_paying("company", "company"),
            "top_paying_provinces": self.top_paying("province", "prov"),
            "top_paying_classifications": self.top_paying("category", "classification"),
        }


def dashboard_reports(postings: DataFrame, sel: Selection = EVERYTHING, materialize: bool = True) -> Dashboard:
    """Every report of a selection from one pass over the postings table, and the choices from another over three columns."""
    cube, choices = report_cube(R.report_rows(postings, sel)), choice_cube(postings)
    if materialize:
        shared_dir(postings.sparkSession)
        cube, choices = cube.checkpoint(eager=True), choices.checkpoint(eager=True)
    return Dashboard(cube, choices, sel)


# ---------------------------------------------------------------------------
# Saved selections.

def _picked(values: str) -> Column:
    """The values a selection picks; NULL stands for all of them."""
    return F.array_distinct(F.filter(values, lambda v: v.isNotNull() & ~v.isin(list(NA_TOKENS))))


def saved_filter_kpis(filters: DataFrame, postings: DataFrame) -> DataFrame:
    """has_rows and the headline figures of every saved selection.

    Postings are added up by province, category, salary and company first. Selections
    then meet them in tiles of whole companies, which makes the distinct counts exact
    and keeps every task's memory within the size of a tile.
    """
    shared_dir(postings.sparkSession)
    selections = filters.select(
        F.monotonically_increasing_id().alias("selection"), "filter_id", _picked("provinces").alias("provinces"),
        _picked("classifications").alias("classifications"), F.col("salary_lo").cast("long").alias("salary_lo"),
        F.col("salary_hi").cast("long").alias("salary_hi")).checkpoint(eager=True)
    cells = R.selected_rows(postings).groupBy("prov", "classification", "avg_salary", "company").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("job_titles").alias("n_titles"),
        F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary"))
    totals = selection_figures(selections.drop("filter_id"), cells).groupBy("selection").agg(
        F.max("has_rows").alias("has_rows"), F.sum("n_titles").alias("total_job_titles"),
        F.sum("companies").alias("total_companies"), F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
        F.try_divide(F.sum("salaries"), F.sum("n_rows")).alias("avg_salary"))
    found = selections.select("selection", "filter_id").join(totals, "selection", "left")
    return found.select(
        "filter_id",
        F.coalesce("has_rows", F.lit(False)).alias("has_rows"),
        F.coalesce("total_job_titles", F.lit(0)).cast("long").alias("total_job_titles"),
        F.coalesce("total_companies", F.lit(0)).cast("long").alias("total_companies"),
        F.col("min_salary").cast("int").alias("min_salary"),
        F.col("max_salary").cast("int").alias("max_salary"),
        "avg_salary",
    )
