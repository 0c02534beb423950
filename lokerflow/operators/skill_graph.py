"""Related skills by a random walk over the graph of skills that postings name together.

A walker starts at a skill; at each step it jumps back with probability ``RESTART`` or follows a
link in proportion to its weight.  The share of steps it spends on another skill says how near that is.  With the
step matrix P and ``c = 1 - RESTART`` the shares are ``RESTART * (I + cP + (cP)^2 + ...)``.  Each round
of squaring doubles the number of terms summed, so few rounds are needed.  Matrices
are tables of square blocks, multiplied by joins.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import broadcast_if_small, shared_dir
from .market import words_of

# Ship the block arithmetic to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESTART = 0.15
# The walk is summed until what is left of it is below this share.
REMAINDER = 1e-12
BLOCK = 1024
BLOCK_SCHEMA = "i int, j int, cells binary"


def skill_links(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """``(a, b, weight)``: in how many postings two requested words occur together, in both directions."""
    asked = requests.select(F.explode(words_of("skills")).alias("word")).distinct()
    texts = postings.groupBy("qualifications").agg(F.count(F.lit(1)).alias("rows"))
    texts = texts.select(F.monotonically_increasing_id().alias("text"), "rows", words_of("qualifications").alias("words"))
    held = (texts.select("text", "rows", F.explode("words").alias("word")).join(broadcast_if_small(asked), "word")
            .groupBy("text").agg(F.first("rows").alias("rows"), F.array_sort(F.collect_list("word")).alias("words")))
    # Postings with the same skills are counted as one before pairs are formed.
    sets = held.groupBy("words").agg(F.sum("rows").alias("rows"))
    pairs = (sets.select("words", "rows", F.explode("words").alias("a")).select("a", "rows", F.explode("words").alias("b"))
             .where("a <> b"))
    return pairs.groupBy("a", "b").agg(F.sum("rows").alias("weight"))


def _product(a: DataFrame, b: DataFrame, size: int) -> DataFrame:
    """The product of two matrices of blocks, as blocks that are still to be summed by place."""
    def multiply(batches):
        for batch in batches:
            for i, j, left, right in zip(*(batch.column(c).to_pylist() for c in range(4))):
                left, right = (np.frombuffer(x, np.float64).reshape(size, size) for x in (left, right))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i], pa.int32()), pa.array([j], pa.int32()), pa.array([(left @ right).tobytes()], pa.binary())],
                    names=["i", "j", "cells"])

    pairs = a.select("i", F.col("j").alias("k"), F.col("cells").alias("left")).join(
        b.select(F.col("i").alias("k"), "j", F.col("cells").alias("right")), "k")
    return pairs.select("i", "j", "left", "right").mapInArrow(multiply, BLOCK_SCHEMA)


def _summed(blocks: DataFrame) -> DataFrame:
    """Blocks at one place added up."""
    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(cells, np.float64) for cells in part["cells"])
        return part[:1].assign(cells=[total.tobytes()])

    return blocks.groupBy("i", "j").applyInPandas(add, BLOCK_SCHEMA).checkpoint(eager=True)


def _blocks(cells: DataFrame, size: int) -> DataFrame:
    """``(row, col, value)`` as a matrix of dense blocks."""
    def fill(part: pd.DataFrame) -> pd.DataFrame:
        dense = np.zeros((size, size))
        dense[part["row"] % size, part["col"] % size] = part["value"]
        return pd.DataFrame({"i": part["row"][:1] // size, "j": part["col"][:1] // size, "cells": [dense.tobytes()]})

    place = [(F.col(c) / size).cast("int") for c in ("row", "col")]
    return cells.groupBy(*place).applyInPandas(fill, BLOCK_SCHEMA).checkpoint(eager=True)


def walk_shares(links: DataFrame, restart: float = RESTART, block: int = BLOCK) -> DataFrame:
    """``(a, b, score)``: the share of steps that a walker from ``a`` spends on ``b``, for all ``b`` within reach.

    ``links``: ``(a, b, weight)`` in both directions.
    """
    shared_dir(links.sparkSession)
    links = links.checkpoint(eager=True)
    nodes = links.select("a").distinct().select("a", (F.row_number().over(Window.orderBy("a")) - 1).alias("number"))
    nodes = nodes.checkpoint(eager=True)
    size = min(block, max(nodes.count(), 1))
    out = links.groupBy("a").agg(F.sum("weight").alias("out"))
    steps = (links.join(out, "a").join(nodes.withColumnRenamed("number", "row"), "a")
             .join(nodes.select(F.col("a").alias("b"), F.col("number").alias("col")), "b")
             .select("row", "col", ((1 - restart) * F.col("weight") / F.col("out")).alias("value")))
    power = _blocks(steps, size)
    total = _blocks(nodes.select(F.col("number").alias("row"), F.col("number").alias("col"), F.lit(1.0).alias("value")), size)
    left = 1 - restart
    while left > REMAINDER:
        total = _summed(total.unionByName(_product(power, total, size)))
        left *= left
        if left > REMAINDER:
            power = _summed(_product(power, power, size))

    def reached(batches):
        for batch in batches:
            for i, j, cells in zip(*(batch.column(c).to_pylist() for c in range(3))):
                dense = np.frombuffer(cells, np.float64).reshape(size, size)
                row, col = np.nonzero(dense)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((row + i * size).astype(np.int32)), pa.array((col + j * size).astype(np.int32)),
                     pa.array(restart * dense[row, col])], names=["row", "col", "score"])

    shares = total.mapInArrow(reached, "row int, col int, score double").where("row <> col")
    return (shares.join(nodes.select("a", F.col("number").alias("row")), "row")
            .join(nodes.select(F.col("a").alias("b"), F.col("number").alias("col")), "col").select("a", "b", "score"))


def related_skills(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """For each requested skill all others that postings link it to, directly or not: ``(skill, related, score)``."""
    return walk_shares(skill_links(requests, postings)).toDF("skill", "related", "score")
