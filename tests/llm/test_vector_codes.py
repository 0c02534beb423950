import math
import random

import numpy as np
import pytest

from lokerflow.llm.vector_codes import Lists, compress, squared

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds, scale):
    """Lloyd's algorithm by comparing every part with every entry."""
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(p, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), j) for j, e in enumerate(books[p]))

    for _ in range(rounds):
        labels = {i: [nearest(p, v)[1] for p, v in enumerate(vs)] for i, vs in cut.items()}
        for p in range(parts):
            for j in range(len(books[p])):
                own = [cut[i][p] for i in cut if labels[i][p] == j]
                if own:
                    books[p][j] = [sum(c) // len(own) for c in zip(*own)]
    found = {i: [nearest(p, v) for p, v in enumerate(vs)] for i, vs in cut.items()}
    return {i: (bytes(j for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("entries, scale", [(16, 4096), (16, 4), (3, 64)])
def test_equals_comparing_all_entries(spark, entries, scale):
    rng = np.random.default_rng(entries + scale)  # a small scale gives many ties
    centres = rng.normal(size=(12, 16))
    rows = [(int(i), [float(x) for x in np.float32(centres[i % 12] + rng.normal(size=16) * 0.3)]) for i in
            rng.permutation(700)]
    table = spark.createDataFrame([(i, v, i % 3) for i, v in rows], SCHEMA)
    codes, books = compress(table, parts=4, entries=entries, rounds=5, scale=scale)
    expected, expected_books = plain_codes(rows, 4, entries, 5, scale)
    assert books == expected_books
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == expected


def test_bounds_hold_and_save_distances():
    rng = np.random.default_rng(1)
    points, books = rng.integers(-999, 999, (500, 3)), rng.integers(-999, 999, (1, 16, 3))
    part = np.zeros(500, dtype=np.int64)
    lists = Lists.unknown(500, 6)
    assert lists.settle(points, part, books)[-1] == 500
    for step, b in ((3, 6), (9, 4), (3, 3), (60, 2)):
        moved = books + rng.integers(-step, step, books.shape)
        lists.move(part, np.sqrt(((moved - books) ** 2).sum(axis=2)))
        lists.cut(b)
        books = moved
        searched = lists.settle(points, part, books)
        exact = squared(points, books[part])
        assert (lists.near[:, 0] == exact.argmin(axis=1)).all()
        listed = np.take_along_axis(exact, lists.near.astype(int), axis=1)
        assert (listed[:, 0] <= lists.bounds[:, 0].astype(float) ** 2).all()
        assert (np.maximum(lists.bounds[:, 1:-1], 0).astype(float) ** 2 <= listed[:, 1:]).all()
        others = np.ones_like(exact, dtype=bool)
        np.put_along_axis(others, lists.near.astype(int), False, axis=1)
        assert (np.maximum(lists.bounds[:, -1], 0).astype(float) ** 2 <= np.where(others, exact, 1 << 60).min(axis=1)).all()
        assert searched.sum() < 500


def test_unusable_few_repeated_and_no_vectors(spark):
    rng = random.Random(4)
    good = [(i, [rng.random() for _ in range(8)]) for i in range(5)]
    good = [(i, [float(np.float32(x)) for x in v]) for i, v in good]
    bad = [(10, None), (11, []), (12, [None] * 8), (13, [float("nan")] * 8), (14, [float("-inf")] * 8),
           (15, [1e6] * 8), (16, [0.5])]
    table = spark.createDataFrame([(i, v, None) for i, v in good + [good[4]] + bad], SCHEMA)
    codes, books = compress(table, keep=["vec_id", "label"], parts=4)
    rows = codes.collect()
    assert sorted(r["vec_id"] for r in rows) == [0, 1, 2, 3, 4, 4]
    assert all(r["error"] == 0 for r in rows) and len(books[0]) == 6
    assert compress(table.limit(0)).codes.collect() == []
    with pytest.raises(ValueError):
        compress(table, parts=3)
