"""Near titles and names against comparing all pairs."""

import os
import random

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root
from lokerflow.jobs import lookalike_jobs as J
from lokerflow.operators import lookalikes as L


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["reworded_reposts", "misspelt_names"])
def test_equals_comparing_all_pairs(spark, duck, folder, name):
    folder = os.path.join(data_root(), folder)
    got = rows_of_spark(getattr(J, name)(spark, folder))
    assert_same_rows(got, rows_of_duck(duck(folder), getattr(J, name.upper() + "_SQL")), name)


def postings(spark, rows):
    return spark.createDataFrame(rows, "job_titles string, company string, city string, prov string")


@pytest.mark.parametrize("similarity", [0.5, 0.75, 1.0])
def test_titles_of_few_words(spark, similarity):
    """Made-up titles of a few words each, so that many pairs lie just above or below the bound."""
    rng = random.Random(similarity)

    def some(n):
        return {(" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(9))), rng.choice("XY")) for _ in range(n)}

    new, old = some(150), some(150)
    expected = set()
    for title, company in new - old:
        for stored, other in old:
            a, b = set(title.split()), set(stored.split())
            if company == other and a & b and len(a & b) / len(a | b) >= similarity:
                expected.add((title, company, stored, len(a & b) / len(a | b)))
    frames = [postings(spark, [(t, c, None, "P") for t, c in rows] * 2 + [(None, "X", None, "P"), ("a", None, None, "P")])
              for rows in (new, old)]
    found = [tuple(r) for r in L.reworded_reposts(*frames, similarity).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_reworded_example(spark):
    new = postings(spark, [("Data Engineer - Segera", "PT A", None, "P"), ("Data Engineer", "PT B", None, "P")])
    old = postings(spark, [("SENIOR Data Engineer (Segera)", "PT A", None, "P")])
    assert [tuple(r) for r in L.reworded_reposts(new, old).collect()] == [
        ("Data Engineer - Segera", "PT A", "SENIOR Data Engineer (Segera)", 0.75)]


def test_one_edit(spark):
    near = [("kota wangra", "kota wangraw"), ("ab", "ba"), ("a", "b"), ("abc", "abd"), ("aab", "ab"), ("é🙂x", "🙂éx"), ("a", "ab")]
    far = [("abc", "cba"), ("abcd", "badc"), ("abc", "abcde"), ("abcd", "acbe"), ("ca", "abc"), ("kota", "desa")]
    rows = spark.createDataFrame([(a, b, True) for a, b in near] + [(a, b, False) for a, b in far], "a string, b string, near boolean")
    assert rows.where(L.one_edit_apart("a", "b") != rows["near"]).collect() == []
    for a, b in near + far:
        found = L.near_names(spark.createDataFrame([("f", a), ("f", b)], "field string, name string")).count()
        assert found == (2 if (a, b) in near else 0), (a, b)


def test_case_and_white_space_do_not_matter(spark):
    rows = [(None, c, None, "P") for c in ["PT  Maju", "pt maju ", "PT Majuu", " ", None, "PT Lain"]]
    found = L.misspelt_names(postings(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("company", "pt majuu", "pt maju", 1, 2)]
