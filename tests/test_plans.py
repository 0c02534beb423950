"""Physical plans: pushdown, pruning, broadcasts, and Python only in the HTML step."""

import io
from contextlib import redirect_stdout

from lokerflow.jobs import audit_jobs, report_jobs, staging_jobs
from lokerflow.operators.reports import Selection


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_staging_day_filter_reaches_the_scan(spark, sf_mid):
    text = plan(staging_jobs.transform_postings(spark, sf_mid))
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date," in text


def test_transform_never_shuffles_history(spark, sf_mid):
    text = plan(staging_jobs.transform_postings(spark, sf_mid))
    assert "BroadcastHashJoin LeftAnti" in text
    assert "BroadcastHashJoin LeftSemi" in text
    assert "BroadcastHashJoin LeftOuter" in text          # geo
    # history is read for its two key columns only
    assert "ReadSchema: struct<job_titles:string,company:string>" in text


def test_selection_is_pushed_and_columns_pruned(spark, sf_mid):
    sel = Selection(provinces=["DKI JAKARTA"], classifications=None, salary_lo=1, salary_hi=None)
    text = plan(report_jobs.count_by_province(spark, sf_mid, sel))
    assert "In(prov, [DKI JAKARTA])" in text or "EqualTo(prov,DKI JAKARTA)" in text
    assert "GreaterThanOrEqual(avg_salary,1)" in text
    assert "ReadSchema: struct<prov:string,classification:string,avg_salary:int>" in text


def test_top_k_does_not_sort_everything(spark, sf_mid):
    text = plan(report_jobs.top_paying_companies(spark, sf_mid))
    assert "TakeOrderedAndProject" in text


def test_no_python_outside_html_parsing(spark, sf_mid):
    jobs = [staging_jobs.transform_postings, staging_jobs.latest_per_posting_key,
            audit_jobs.staging_parse_audit, report_jobs.kpi_summary, report_jobs.work_type_share,
            audit_jobs.approx_top_hiring_companies]
    for job in jobs:
        text = plan(job(spark, sf_mid))
        assert "Python" not in text and "ArrowEval" not in text and "MapInPandas" not in text, job.__name__
