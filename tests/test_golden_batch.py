"""A hand-worked batch through the daily load (both modes) and the dashboard.

All rows are made up for the test; expected values were worked out by hand
from the parsing rules.
"""

import datetime as dt

import pytest

from lokerflow.operators.reports import Selection
from lokerflow.plans.dashboard import dashboard_reports
from lokerflow.plans.load import run_daily_load
from lokerflow.schemas import GEO_SCHEMA, POSTINGS_SCHEMA, RAW_COLUMNS
from lokerflow.sources.tables import read_postings, write_postings

IT = "Software (IT)"
BATCH = [
    # job_titles, company, dates, location, salary, qualifications, classification
    ("Data Engineer", "PT Alfa", "Posted 3 jam yang lalu", "Jakarta Selatan, Jakarta Raya",
     "Rp 8.000.000 – Rp 12.000.000 per month", "Python, SQL; 3+ years", IT),
    ("Data Engineer", "PT Alfa", "Posted 2 hari yang lalu", "Bandung, Jawa Barat", None, "Excel; SQL", IT),
    ("Analyst", "PT Beta", "Posted 11 jam yang lalu", "Jakarta Raya", None, "Excel; SQL", IT),
    ("Tester", "PT Beta", "Posted 30+ hari yang lalu", "Bali", "Rp 5.000.000 per month", "C++; C#; S3", "Other"),
    ("DevOps", "PT Gama", "Posted 45 menit yang lalu", "Tarakan, Kalimantan Utara",
     "Rp 5.000.000 - Rp 7.000.000", "123; !!!", IT),
    ("Designer", "PT Gama", "Posted 2 hari yang lalu", "Cikarang, Bekasi, Jawa Barat",
     "Rp 4.000.000 – Rp 6.000.001", "Résumé", IT),
    ("Designer", "PT Gama", "Posted 20 detik yang lalu", "Bandung, Jawa Barat", None, "Able to showcase work", IT),
    ("Writer", "PT Delta", "Posted 3 jam yang lalu", "Bandung, Jawa Barat", None, None, IT),
    ("Admin", "PT Delta", "Posted 3 jam yang lalu", "Bandung, Jawa Barat", "Kompetitif", "Excel; SQL", IT),
]
GEO = [("DKI JAKARTA", -6.2, 106.8), ("JAWA BARAT", -7.1, 107.7), ("BALI", -8.4, 115.2),
       ("KALIMANTAN UTARA", None, None)]
STORED = [("Admin", "Full time", "BANDUNG", "JAWA BARAT", -7.1, 107.7, "IT", "PT Delta", 0, 0, 0, "excel",
           dt.date(2025, 7, 1)),
          ("Support", "Full time", "BANDUNG", "JAWA BARAT", -7.1, 107.7, "IT", "PT Eta", 0, 0, 0, "excel",
           dt.date(2025, 7, 10))]

EXPECTED = {
    ("Data Engineer", "PT Alfa"): (dt.date(2025, 7, 10), "JAKARTA SELATAN", "DKI JAKARTA", -6.2, 106.8, "IT",
                                   8000000, 12000000, 10000000, "python sql years"),
    ("Analyst", "PT Beta"): (dt.date(2025, 7, 9), "JAKARTA RAYA", "DKI JAKARTA", -6.2, 106.8, "IT", 0, 0, 0,
                             "excel sql"),
    ("Tester", "PT Beta"): (dt.date(2025, 6, 9), "BALI", "UNKNOWN", 0.0, 0.0, "", 5000000, 0, 2500000, "c c s"),
    ("DevOps", "PT Gama"): (dt.date(2025, 7, 10), "TARAKAN", "KALIMANTAN UTARA", 0.0, 0.0, "IT", 0, 0, 0, ""),
    ("Designer", "PT Gama"): (dt.date(2025, 7, 8), "CIKARANG", "BEKASI", 0.0, 0.0, "IT", 4000000, 6000001,
                              5000000, "r sum"),
}


def _inputs(spark, tmp_path):
    raw = spark.createDataFrame(
        [(t, d, loc, "Full time", cls, c, sal, "2025-07-10 10:00:00", q) for t, c, d, loc, sal, q, cls in BATCH],
        ", ".join(f"{c} string" for c in RAW_COLUMNS))
    geo = spark.createDataFrame(GEO, GEO_SCHEMA)
    postings = str(tmp_path / "postings")
    write_postings(spark.createDataFrame(STORED, POSTINGS_SCHEMA), postings, "append")
    return raw, geo, postings


@pytest.mark.parametrize("mode,total", [("append", 7), ("replace_dates", 6)])
def test_golden_batch_load(spark, tmp_path, mode, total):
    raw, geo, postings = _inputs(spark, tmp_path)
    result = run_daily_load(spark, raw, geo, "2025-07-10", str(tmp_path / "staging"), postings,
                            str(tmp_path / "export"), mode=mode)
    assert result.new_rows == 5
    table = read_postings(spark, postings)
    assert table.count() == total
    if mode == "replace_dates":
        assert table.where("company = 'PT Eta'").count() == 0
    rows = {(r.job_titles, r.company): r for r in table.collect()}
    for key, want in EXPECTED.items():
        r = rows[key]
        got = (r.posting_date, r.city, r.prov, round(r.lat, 4), round(r.long, 4), r.classification,
               r.min_salary, r.max_salary, r.avg_salary, r.qualifications)
        assert got == want, key
    # a rerun of the day adds nothing in append mode
    if mode == "append":
        again = run_daily_load(spark, raw, geo, "2025-07-10", str(tmp_path / "staging"), postings)
        assert again.new_rows == 0


def test_golden_reports(spark, tmp_path):
    raw, geo, postings = _inputs(spark, tmp_path)
    only_new = str(tmp_path / "new")
    run_daily_load(spark, raw, geo, "2025-07-10", str(tmp_path / "staging"), postings)
    new = read_postings(spark, postings).where("company <> 'PT Eta' AND job_titles <> 'Admin'")
    write_postings(new, only_new, "append")
    board = dashboard_reports(read_postings(spark, only_new)).tables()
    k = board["kpi_summary"].collect()[0]
    assert (k.total_job_titles, k.total_companies, k.min_salary, k.max_salary, k.avg_salary) == \
        (4, 3, 0, 12000000, 3750000.0)
    assert dict(board["count_by_province"].collect()) == {"DKI JAKARTA": 2, "BEKASI": 1, "KALIMANTAN UTARA": 1}
    c = board["map_center"].collect()[0]
    assert (round(c.lat, 4), round(c.long, 4)) == (-2.0667, 35.6)
    p = board["peak_posting_day"].collect()[0]
    assert (p.posting_date, p.total_postings) == (dt.date(2025, 7, 10), 2)
    assert [tuple(r) for r in board["work_type_share"].collect()] == [("Full time", 4, 100.0)]
    assert [tuple(r) for r in board["top_paying_companies"].collect()] == \
        [("PT Alfa", 10000000.0), ("PT Gama", 2500000.0), ("PT Beta", 0.0)]
    labels = board["kpi_labels"].collect()[0]
    assert tuple(labels) == ("Rp 0", "Rp 3,750,000", "Rp 12,000,000")
    from lokerflow.operators import reports as R
    b = R.salary_bounds(R.selected_rows(read_postings(spark, only_new))).collect()[0]
    assert (b.lo, b.hi) == (0, 10000000)
    empty = dashboard_reports(read_postings(spark, only_new), Selection(salary_lo=20_000_000)).tables()
    assert empty["peak_posting_day"].count() == 0


def test_share_of_one_in_thirty_two(spark):
    from lokerflow.operators.reports import work_type_share
    rows = [("A",)] + [("B",)] * 31
    df = spark.createDataFrame(rows, "type_work string")
    got = {r.type_work: r.percent for r in work_type_share(df).collect()}
    assert got == {"A": 3.12, "B": 96.88}
