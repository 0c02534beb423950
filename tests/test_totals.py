"""Stored totals: renewed for touched dates only, equal to a full recount, and right again after a stop."""

import datetime as dt
import glob

import pytest

from lokerflow.plans import totals as T
from lokerflow.schemas import POSTINGS_SCHEMA
from lokerflow.sources.tables import read_postings, write_postings

D = [dt.date(2026, 1, d) for d in range(1, 5)]


def posting(title, company, day, prov="BALI", category="IT", salary=10):
    return (title, "Full", None, prov, 0.0, 0.0, category, company, 0, 0, salary, "", day)


@pytest.fixture
def table(spark, tmp_path):
    """Two days of made-up postings, their totals, and a way to load more."""
    path, root = str(tmp_path / "postings"), str(tmp_path / "totals")

    def load(rows, renew=True):
        added = spark.createDataFrame(rows, POSTINGS_SCHEMA)
        T.note_dates(added, root)
        write_postings(added, path)
        return T.renew_totals(spark, path, root) if renew else None

    write_postings(spark.createDataFrame([
        posting("a", "X", D[0]), posting("b", "X", D[0], salary=0), posting(None, None, D[1]), posting("c", "Y", None)],
        POSTINGS_SCHEMA), path)
    assert set(T.renew_totals(spark, path, root)) == {D[0], D[1], None}
    return path, root, load


def present(spark, root, per_place=False):
    return sorted(map(tuple, T.read_totals(spark, root, per_place).collect()), key=str)


def recount(spark, path, per_place=False):
    counted = T.count_totals(read_postings(spark, path)).where(f"per_place = {per_place}")
    return sorted(map(tuple, counted.select(*T.read_totals(spark, path, per_place).columns).collect()), key=str)


def test_renewal_equals_a_recount_and_reads_touched_dates_only(spark, table):
    path, root, load = table
    for untouched in glob.glob(f"{path}/posting_date={D[1]}/*.parquet"):
        with open(untouched, "wb") as file:
            file.write(b"unreadable on purpose")
    assert set(load([posting("d", "Y", D[0], salary=40), posting("e", "Y", D[2], prov="ACEH"), posting("f", "Z", None)])) == {
        D[0], D[2], None}
    assert present(spark, root) == sorted([
        (D[0], 3, 3, 2, 50 / 3), (D[1], 1, 0, 0, 10.0), (D[2], 1, 1, 1, 10.0), (None, 2, 2, 2, 10.0)], key=str)
    assert (D[2], "ACEH", "IT", 1, 1, 1, 10.0) in present(spark, root, True)
    assert T.renew_totals(spark, path, root) == []


def test_both_levels_equal_a_recount(spark, table):
    path, root, load = table
    load([posting("d", "Y", D[0], category=None), posting("e", "Y", D[3], category="")])
    for per_place in (False, True):
        assert present(spark, root, per_place) == recount(spark, path, per_place)


def test_a_load_that_stopped_is_made_up_for(spark, table):
    path, root, load = table
    load([posting("d", "Y", D[1])], renew=False)
    assert present(spark, root) != recount(spark, path)
    assert load([]) == [D[1]]
    assert present(spark, root) == recount(spark, path)


def test_no_totals_yet(spark, tmp_path):
    assert T.read_totals(spark, str(tmp_path)).collect() == []
