"""Properties of the parsers and operators on generated input."""

import os

from hypothesis import given, settings, strategies as st

from lokerflow.functions import parsing as P
from lokerflow.jobs import report_jobs
from lokerflow.operators import cleaning as C
from lokerflow.operators.reports import classification_trend_wide, report_rows


texts = st.lists(st.one_of(st.none(), st.text(max_size=60)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_cleaning_is_idempotent_and_letters_only(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "q string")
    rows = df.select(P.clean_text("q").alias("c"), P.clean_text(P.clean_text("q")).alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        if r.c is not None:
            assert all(ch == " " or "a" <= ch <= "z" for ch in r.c)
            assert "  " not in r.c and r.c == r.c.strip(" ")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["x", "y", None]),
                          st.one_of(st.none(), st.dates())), min_size=1, max_size=30))
def test_latest_per_key_gives_unique_keys_and_the_latest_date(spark, rows):
    df = spark.createDataFrame(rows, "job_titles string, company string, posting_date date")
    out = C.latest_per_key(df, carry=["posting_date"]).collect()
    keys = [(r.job_titles, r.company) for r in out]
    assert len(keys) == len(set(keys)) == len({(a, b) for a, b, _ in rows})
    for r in out:
        dates = [d for a, b, d in rows if (a, b) == (r.job_titles, r.company)]
        want = None if None in dates else max(dates)
        assert r.posting_date == want


def test_trend_cells_sum_to_daily_totals(spark, sf_mid):
    postings = spark.read.parquet(os.path.join(sf_mid, "posting_history.parquet"))
    wide = classification_trend_wide(report_rows(postings)).toPandas().set_index("posting_date")
    daily = report_jobs.daily_postings(spark, sf_mid).toPandas().set_index("posting_date")
    assert (wide.sum(axis=1) == daily["total_postings"]).all()


def test_result_does_not_depend_on_partitioning(spark, sf_mid):
    staged = spark.read.parquet(os.path.join(sf_mid, "staged_postings.parquet"))
    parsed = C.parse_staged(staged).where("NOT is_noise")
    a = C.latest_per_key(parsed, carry=["posting_date", "dates", "salary"]).collect()
    b = C.latest_per_key(parsed.repartition(13), carry=["posting_date", "dates", "salary"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_golden_values(spark):
    """Hand-worked values of the parsers, on made-up rows."""
    rows = [
        ("Posted 3 jam yang lalu", "2025-07-10 10:00:00", "Jakarta Selatan, Jakarta Raya",
         "Rp 8.000.000 – Rp 12.000.000 per month", "Software (IT)", "Python, SQL; 3+ years"),
        ("Posted 11 Jam yang lalu", "2025-07-10 10:00:00", "Jakarta Raya", None, "A (b) (c)", "Excel; SQL"),
        ("Posted 30+ hari yang lalu", "2025-07-10 10:00:00", "Bali", "Rp 5.000.000 per month",
         "Other", "C++; C#; S3"),
        ("Posted 45 menit yang lalu", "2025-07-10 10:00:00", "Cikarang, Bekasi, Jawa Barat",
         "Rp 5.000.000 - Rp 7.000.000", "X (TI (Jaringan))", "Résumé"),
        ("Posted 2 minggu yang lalu", "2025-07-10 00:10:00", None, "Rp 7,5 jt – Rp 9 jt", None, None),
        ("Posted 99999999999 hari", "2025-07-10 10:00:00", "A,B", "Rp 4.000.000 – Rp 6.000.001", "()", "123; !!!"),
    ]
    df = spark.createDataFrame(rows, "dates string, scraped_at string, location string, salary string, "
                                     "classification string, qualifications string")
    city, prov = P.location_parts("location")
    out = df.select(
        P.posting_date("scraped_at", "dates").cast("string").alias("d"), city.alias("city"), prov.alias("prov"),
        P.salary_min("salary").alias("lo"), P.salary_max("salary").alias("hi"),
        P.salary_midpoint(P.salary_min("salary"), P.salary_max("salary")).alias("mid"),
        P.extract_category("classification").alias("cat"), P.clean_text("qualifications").alias("q"),
        P.is_noise(P.clean_text("qualifications")).alias("noise")).collect()
    got = [tuple(r) for r in out]
    assert got == [
        ("2025-07-10", "JAKARTA SELATAN", "DKI JAKARTA", 8000000, 12000000, 10000000, "IT", "python sql years", False),
        ("2025-07-09", "JAKARTA RAYA", "DKI JAKARTA", 0, 0, 0, "b", "excel sql", False),
        ("2025-06-09", "BALI", "", 5000000, 0, 2500000, "", "c c s", False),
        ("2025-07-10", "CIKARANG", "BEKASI", 0, 0, 0, "TI (Jaringan", "r sum", False),
        ("2025-06-09", None, None, 75, 9, 42, None, None, True),
        (None, "A", "B", 4000000, 6000001, 5000000, "", "", False),
    ]


def test_noise_drop_number_parse_and_projection(spark):
    """Made-up rows: noise is a substring match and NULL text is noise."""
    from lokerflow.operators.cleaning import drop_noise, select_postings
    from lokerflow.schemas import POSTING_COLUMNS
    df = spark.createDataFrame([("Able to showcase work",), ("Excel; SQL",), (None,), ("Berapa gaji?",)], "qualifications string")
    assert [r[0] for r in drop_noise(df).collect()] == ["Excel; SQL"]
    nums = spark.createDataFrame([("1,234,567",), ("12.5",), ("x",), (None,)], "t string")
    assert [r[0] for r in nums.select(P.parse_number("t")).collect()] == [1234567.0, 12.5, None, None]
    wide = spark.createDataFrame([tuple([None] * 13) + (1,)],
                                 ", ".join(f"{c} string" for c in POSTING_COLUMNS) + ", extra int")
    assert select_postings(wide).columns == POSTING_COLUMNS


def test_fused_cleaning_equals_its_two_steps(spark, sf_small):
    staged = spark.read.parquet(os.path.join(sf_small, "staged_postings.parquet"))
    rows = staged.select(P.clean_text("qualifications").alias("a"),
                         P.collapse_spaces(P.letters_only("qualifications")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_named_report_steps(spark, sf_small):
    from lokerflow.operators import reports as R
    postings = spark.read.parquet(os.path.join(sf_small, "posting_history.parquet"))
    rows = R.report_rows(postings)
    coords = R.province_coordinates(rows).collect()
    assert len(coords) == len({(r.prov, r.lat, r.long) for r in coords})
    counts = R.count_by_work_type(rows)
    assert counts.agg({"count": "sum"}).first()[0] == rows.where("type_work IS NOT NULL").count()
    ranked = [r["count"] for r in R.rank_by_count(counts, "count", "type_work").collect()]
    assert ranked == sorted(ranked, reverse=True)
    dates = spark.createDataFrame([("2025-07-09",), ("bad",), (None,)], "d string")
    assert [r[0] and r[0].isoformat() for r in dates.select(P.parse_date("d")).collect()] == \
        ["2025-07-09", None, None]
