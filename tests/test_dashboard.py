"""One-pass dashboard equals the single reports; saved selections against brute force."""

import datetime as dt
import json
import os

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root
from lokerflow.jobs import dashboard_jobs as D
from lokerflow.jobs import report_jobs as J
from lokerflow.operators.reports import Selection, classification_trend_wide
from lokerflow.operators.selection_tiles import selection_figures
from lokerflow.plans.dashboard import REPORT_KEYS, dashboard_reports

SINGLE = ["report_facets", "report_has_rows", "salary_bounds", "kpi_summary", "kpi_labels", "count_by_province", "province_map", "map_center",
          "daily_postings", "distinct_daily_totals", "peak_posting_day", "daily_by_classification",
          "work_type_share", "count_by_classification", "count_by_company",
          "count_by_province_classification", "mean_salary_by_company", "mean_salary_by_province",
          "mean_salary_by_classification", "top_paying_companies", "top_paying_provinces",
          "top_paying_classifications"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_tables_equal_single_reports(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    postings = spark.read.parquet(os.path.join(tables_dir, "posting_history.parquet"))
    board = dashboard_reports(postings).tables()
    for name in SINGLE:
        want = rows_of_spark(getattr(J, name)(spark, tables_dir))
        assert_same_rows(rows_of_spark(board[name]), want, name)


def test_choices_follow_the_selection(spark, sf_mid):
    postings = spark.read.parquet(os.path.join(sf_mid, "posting_history.parquet"))
    for sel in (Selection(provinces=["DKI JAKARTA"], salary_lo=5_000_000), Selection(provinces=["NOWHERE"])):
        board = dashboard_reports(postings, sel)
        for name, table in (("report_has_rows", board.has_rows()), ("salary_bounds", board.salary_bounds())):
            assert table.collect() == getattr(J, name)(spark, sf_mid, sel).collect()


def test_long_table_holds_every_figure(spark, sf_small):
    found = {(r["report"], r["keys"], r["figure"]): (r["value"], r["label"])
             for r in D.dashboard_reports(spark, sf_small).collect()}
    seen = 0
    for name in SINGLE:
        for row in getattr(J, name)(spark, sf_small).collect():
            cells = row.asDict()
            keys = {k: cells.pop(k) for k in REPORT_KEYS.get(name, [])}
            cells = {c: "true" if v is True else v for c, v in cells.items()} or {"offered": 1.0}
            match = [v for k, v in found.items() if k[0] == name and same_keys(json.loads(k[1]), keys)
                     and (figure := cells.get(k[2], found)) is not found
                     and (v[1] == str(figure) if isinstance(figure, (str, dt.date)) else v[0] == pytest.approx(figure))]
            assert len(match) == len(cells), (name, row)
            seen += len(cells)
    assert seen == len(found)


def same_keys(found, expected):
    return all(found[k] == (pytest.approx(v) if isinstance(v, float) else str(v) if isinstance(v, dt.date) else v)
               for k, v in expected.items())


def test_trend_columns_for_awkward_category_names(spark):
    names = ["F.M.C.G.", "a`b", "IT", "it", "posting_date"]
    rows = spark.createDataFrame([(dt.date(2026, 1, 1 + i % 2), n) for i, n in enumerate(names)],
                                 "posting_date date, classification string")
    wide = classification_trend_wide(rows)
    assert wide.columns == ["posting_date", "F.M.C.G.", "IT", "a`b", "it (2)", "posting_date (2)"]
    assert [tuple(r)[1:] for r in wide.collect()] == [(1, 1, 0, 0, 1), (0, 0, 1, 1, 0)]


def test_empty_selection(spark, sf_small):
    postings = spark.read.parquet(os.path.join(sf_small, "posting_history.parquet"))
    board = dashboard_reports(postings, Selection(provinces=[])).tables()
    k = board["kpi_summary"].collect()
    assert len(k) == 1 and k[0].total_job_titles == 0 and k[0].total_companies == 0
    assert k[0].min_salary is None and k[0].avg_salary is None
    assert board["peak_posting_day"].count() == 0
    assert board["distinct_daily_totals"].collect()[0][0] == 0


def test_selection_filters(spark, duck, sf_mid):
    sel = Selection(provinces=["DKI JAKARTA", "NA", "NOWHERE"], classifications=None,
                    salary_lo=5_000_000, salary_hi=None)
    got = rows_of_spark(J.kpi_summary(spark, sf_mid, sel))
    want = rows_of_duck(duck(sf_mid), f"""
        SELECT count(job_titles), count(DISTINCT company), CAST(min(min_salary) AS INT),
               CAST(max(max_salary) AS INT), avg(avg_salary)
        FROM ({J.FILTER_REPORT_ROWS_SQL}) WHERE prov = 'DKI JAKARTA' AND avg_salary >= 5000000""")
    assert_same_rows(got, want, "selection")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_saved_filters_match_brute_force(spark, duck, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(D.reports_for_saved_filters(spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), D.REPORTS_FOR_SAVED_FILTERS_SQL)
    assert_same_rows(got, want, "reports_for_saved_filters")


def test_selections_meet_small_tiles_of_whole_companies(spark):
    """No task holds more than a tile, and figures add up over the tiles."""
    rows = [("P" + str(i % 3), "C" + str(i % 2), f"company {i % 50}", 1, i % 2, i % 7 if i % 5 else None, i % 7, 9 + i % 4)
            for i in range(1000)]
    cells = spark.createDataFrame(rows, "prov string, classification string, company string, n_rows long, n_titles long, "
                                        "avg_salary int, min_salary int, max_salary int")
    asked = {0: (None, None, None, None), 1: (["P0", "P2", "nowhere"], ["C1"], 2, 5), 2: (None, [], None, None), 3: (["P1"], None, 6, 2)}
    selections = spark.createDataFrame([(i, *a) for i, a in asked.items()], "selection long, provinces array<string>, "
                                       "classifications array<string>, salary_lo long, salary_hi long")
    found = selection_figures(selections, cells, tile_rows=100).collect()
    for i, (provinces, categories, low, high) in asked.items():
        parts = [r for r in found if r.selection == i]
        assert len(parts) > 3
        chosen = [r for r in rows if (provinces is None or r[0] in provinces) and (categories is None or r[1] in categories)]
        kept = [r for r in chosen if r[5] is not None and (low is None or r[5] >= low) and (high is None or r[5] <= high)]
        assert any(r.has_rows for r in parts) == bool(chosen)
        assert [sum(r[c] for r in parts) for c in ("n_rows", "n_titles", "salaries", "companies")] == [
            len(kept), sum(r[4] for r in kept), sum(r[5] for r in kept), len({r[2] for r in kept})]
        assert min((r.min_salary for r in parts if r.min_salary is not None), default=None) == min((r[6] for r in kept), default=None)
        assert max((r.max_salary for r in parts if r.max_salary is not None), default=None) == max((r[7] for r in kept), default=None)
