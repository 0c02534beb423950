"""Extraction jobs over hand-written pages, with the expected rows worked out by hand."""

import datetime as dt

import pytest

from lokerflow.jobs import extract_jobs as E
from lokerflow.sources.csv_files import latest_raw_batch, read_raw_batch, write_raw_batch
from lokerflow.streaming.page_stream import start_page_extraction

HOST = "https://lowongan.example.test"
LISTING = HOST + "/id/data-jobs?sortmode=ListedDate"


def card(href):
    return f'<article data-testid="job-card"><a{"" if href is None else f" href={href!r}"}>x</a></article>'


def detail(title="Data Analyst", extra="", **fields):
    values = {"advertiser-name": "PT Maju", "job-detail-location": "Bandung, Jawa Barat",
              "job-detail-classifications": "Analis (TI)", "job-detail-work-type": "Kontrak"} | fields
    spans = "".join(f'<span data-automation="{k}">{v}</span>' for k, v in values.items() if v is not None)
    return (f'<h1 data-automation="job-detail-title">{title}</h2>{spans}<span>Posted 2 hari yang lalu</span>'
            f"<p><strong>Kualifikasi</b> umum</strong></p>{extra}<ul><li>SQL<li>Excel &amp; Python</ul>")


def page(number, url, html, hour=0):
    return (number, url, dt.datetime(2026, 3, 2, 8 + hour), 200, html)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        page(1, LISTING, card("/job/1?type=standard") + card(None) + card("http://[bad") + card(" /job/2 ")
             + "<![foo[x]]>" + card("HTTPS://Other.example/a?") + "<article data-testid='promo'><a href='/job/1'></a></article>"),
        page(2, HOST + "/job/1?type=standard", detail(), 1),
        page(3, HOST + "/job/2", detail(**{"advertiser-name": None}, extra="<![if x]>"), 2),
        page(4, HOST + "/job/3", detail("Not linked")),
        page(5, HOST + "/job/2", None),
    ]
    path = tmp_path_factory.mktemp("pages")
    spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string") \
        .write.parquet(str(path / "posting_pages.parquet"))
    return str(path)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_links(spark, folder):
    assert rows_of(E.listing_links(spark, folder, "data")) == [
        (1, 1, HOST + "/job/1?type=standard"), (1, 3, "http://[bad"), (1, 4, HOST + "/job/2"),
        (1, 5, "HTTPS://Other.example/a?")]


def test_followed_links(spark, folder):
    assert rows_of(E.follow_job_links(spark, folder, "data")) == [
        (1, 1, HOST + "/job/1?type=standard", 2), (1, 4, HOST + "/job/2", 3), (1, 4, HOST + "/job/2", 5)]


def test_qualification_items(spark, folder):
    found = dict(rows_of(E.extract_qualification_items(spark, folder)))
    assert found == {1: None, 2: "SQL; Excel & Python", 3: "SQL; Excel & Python", 4: "SQL; Excel & Python"}


def test_rejects_say_what_is_missing(spark, folder):
    every = ["job_titles", "dates", "type_work", "location", "classification", "company", "qualifications"]
    assert rows_of(E.extraction_rejects(spark, folder, "data")) == sorted([
        (1, 2, None, ["link"]), (1, 3, None, ["page"]), (1, 5, None, ["page"]), (1, 4, 3, ["company"]),
        (1, 4, 5, every)], key=str)


def test_postings_are_written_as_the_newest_batch(spark, folder, tmp_path):
    expected = {"job_titles": "Data Analyst", "dates": "Posted 2 hari yang lalu", "location": "Bandung, Jawa Barat",
                "type_work": "Kontrak", "classification": "Analis (TI)", "company": "PT Maju", "salary": None,
                "scraped_at": "2026-03-02 08:00:00", "qualifications": "SQL; Excel & Python"}
    found = E.extract_postings(spark, folder, "data", batch_root=str(tmp_path))
    assert [r.asDict() for r in found.collect()] == [expected]
    stored = read_raw_batch(spark, latest_raw_batch(spark, str(tmp_path)))
    assert [r.asDict() for r in stored.collect()] == [expected]
    write_raw_batch(found.limit(0), str(tmp_path))
    found.write.csv(str(tmp_path / "batch-99999999T000000000000-unfinished"))  # never recorded as finished
    assert read_raw_batch(spark, latest_raw_batch(spark, str(tmp_path))).isEmpty()


def test_a_detail_page_may_arrive_much_later(spark, folder, tmp_path):
    pages = spark.read.parquet(folder + "/posting_pages.parquet")
    source, out, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    late = pages.where("page_id = 2").selectExpr("page_id", "url", "fetched_at + INTERVAL 400 DAYS AS fetched_at",
                                                 "http_status", "html")
    for arrived in (pages.where("page_id <> 2"), late):
        arrived.write.mode("append").parquet(source)
        start_page_extraction(spark, source, out, progress, "2026-03-02 08:00:00", "data",
                              available_now=True).awaitTermination()
    assert [r["job_titles"] for r in spark.read.parquet(out).collect()] == ["Data Analyst"]
