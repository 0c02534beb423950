"""The key filter, and the extraction that parses linked pages only."""

import os

from pyspark.sql import functions as F
from lokerflow.operators.key_filter import key_filter


def test_lets_all_keys_through_and_few_others(spark):
    keys = spark.range(0, 300_000, 7).union(spark.createDataFrame([(None,), (7,)], "id long"))
    may_hold = key_filter(keys, "id")
    passed = spark.range(300_000).where(may_hold(F.col("id")))
    count = passed.count()
    assert passed.where("id % 7 = 0").count() == len(range(0, 300_000, 7))
    assert count - len(range(0, 300_000, 7)) < 0.015 * 300_000
    assert spark.createDataFrame([(None,)], "id long").where(may_hold(F.col("id"))).count() == 0


def test_no_keys_and_too_many(spark):
    assert spark.range(1000).where(key_filter(spark.range(0), "id")(F.col("id"))).count() == 0
    assert key_filter(spark.range(100_000), "id", most_bytes=10_000) is None
