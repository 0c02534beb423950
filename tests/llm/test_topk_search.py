import math
import random

from pyspark.sql import functions as F

from lokerflow.llm.topk_search import top_k


def plain_top(rows, k):
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v)

    codes = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and usable(v)]
    out = []
    for i, q in codes:
        if i % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in codes if j != i)[:k]
            out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scored)]
    return sorted(out)


def found(spark, rows, k):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("mine"))
    return sorted(map(tuple, top_k(vectors, F.col("vec_id") % 20 == 0, k).collect()))


def test_equals_scoring_everything(spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(6)]) for i in range(900)]
    rows = [(i, [float(F32(x)) for x in v]) for i, v in rows]
    rows += [(2000, None), (2001, []), (2020, [None, 1.0]), (2040, [float("nan"), 1.0]), (2041, [float("inf")]),
             (None, [1.0] * 6), (2060, [0.5, 0.5])]
    assert found(spark, rows, 20) == plain_top(rows, 20)


def F32(x):
    import numpy as np
    return np.float32(x)


def test_large_components_few_vectors_and_none(spark):
    rows = [(0, [2.0 ** 40, 1.0]), (1, [2.0 ** 10, -1.0]), (2, [-2.0 ** 10, 0.0])]
    assert found(spark, rows, 20) == plain_top(rows, 20)
    assert found(spark, [(0, [1.0])], 5) == found(spark, [], 5) == []


def test_queries_are_never_copied_to_the_whole_cluster(spark):
    vectors = spark.range(40_000).select(F.col("id").alias("vec_id"), F.array(*[
        (F.pmod(F.xxhash64("id", F.lit(i)), F.lit(64)) / 64).cast("float") for i in range(4)]).alias("embedding"))
    hits = top_k(vectors, F.col("vec_id") % 20 == 0, 3)
    assert "Broadcast" not in hits._jdf.queryExecution().executedPlan().toString()
    some = hits.where("query_id < 100").collect()
    rows = [(r[0], list(r[1])) for r in vectors.collect()]
    codes = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    for q in range(0, 100, 20):
        best = sorted((-sum(a * b for a, b in zip(codes[q], v)), j) for j, v in codes.items() if j != q)[:3]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in some if r["query_id"] == q) == [
            (n + 1, j, -s) for n, (s, j) in enumerate(best)]
