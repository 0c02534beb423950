"""Exact top-k search by inner product, pruned block at a time.

Vectors are kept in ranges of their identifier.  A range is cut into blocks that
know the largest and smallest value of every component, and hold their vectors as
a forward index.  A query first scores the block whose extremes allow the best
score, then every other block whose bound still reaches the k-th best score
found, in this range or an earlier one.  The result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

BLOCK = 128
RANGE_VECTORS = 8192
QUERY_VECTORS = 1024
# Most packed bytes of ranges, and of query blocks, that one task holds.
TILE_BYTES = 16 << 20
PACKED_SCHEMA = "number int, ids binary, codes binary, dims int, kind string"
HITS_SCHEMA = "query_id long, vec_id long, score long"


def usable(vector: str) -> Column:
    """Vectors that are not NULL and hold neither NULL nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def _smallest(codes: np.ndarray) -> np.ndarray:
    """The same integers in the smallest type that holds them."""
    least, most = int(codes.min(initial=0)), int(codes.max(initial=0))
    return codes.astype(next(k for k in (np.int8, np.int16, np.int32, np.int64)
                             if np.iinfo(k).min <= least and most <= np.iinfo(k).max))


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """The vectors in the order of their identifier, as numbered integer matrices of at most ``most`` rows."""
    ranges = max(1, -(-rows.count() // most))
    dealt = rows.repartitionByRange(ranges, "id").sortWithinPartitions("id").select(
        F.spark_partition_id().alias("part"), "id", "codes")

    def pack(batches):
        made = 0
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                some = batch.slice(start, most)
                lists = some.column(2)
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
                codes = np.zeros((len(sizes), int(sizes.max())), dtype=np.int64)
                codes[np.arange(codes.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                codes = _smallest(codes)
                ids = some.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([some.column(0)[0].as_py() + made], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                     pa.array([codes.tobytes()], pa.binary()), pa.array([codes.shape[1]], pa.int32()),
                     pa.array([codes.dtype.name])],
                    names=["number", "ids", "codes", "dims", "kind"])
                made += 1

    return stored(dealt.mapInArrow(pack, PACKED_SCHEMA), "packed-vectors")


def best_in_range(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, codes: np.ndarray, k: int,
                  block: int = BLOCK, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` vectors of one range: positions of queries and vectors, and scores.

    ``ids`` are ascending; equal scores prefer the smaller one.  Scores and
    positions are ranked as one number, in exact big integers where 64 bits
    would not hold it.  Vectors that score below a query's ``least`` may be left out.
    """
    dims = max(queries.shape[1], codes.shape[1])
    queries, codes = (np.pad(m, ((0, 0), (0, dims - m.shape[1]))) for m in (queries, codes))
    largest = max(1, *(int(abs(int(m.min(initial=0)))) + int(m.max(initial=0)) for m in (queries, codes)))
    highest = dims * largest ** 2
    exact = highest < min(1 << 52, (1 << 62) // len(codes))
    kind, work = (np.int64, np.float32 if highest < 1 << 24 else np.float64) if exact else (object, object)
    queries, codes = queries.astype(work), codes.astype(work)
    span = len(codes)
    starts = np.arange(0, span, block)
    high, low = np.maximum.reduceat(codes, starts), np.minimum.reduceat(codes, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    first = np.argmax(bounds, axis=1)
    nothing = -(1 << 62) if exact else -(1 << 200)
    best = np.full((len(queries), k), nothing, dtype=kind)
    needed = np.full(len(queries), nothing, dtype=kind)
    if least is not None:
        needed = (np.clip(least, -highest, highest) if exact else least.astype(object)) * span

    def score(who: np.ndarray, at: int) -> None:
        # A bound or score equal to the k-th score may win by its id.
        open_ = np.maximum(best[who, 0], needed[who])
        reached = bounds[who, at].astype(kind) * span >= open_
        who, open_ = who[reached], open_[reached]
        if not len(who):
            return
        place = np.arange(starts[at], min(starts[at] + block, span))
        scores = queries[who] @ codes[place].T
        better = scores.max(axis=1).astype(kind) * span >= open_
        who = who[better]
        found = scores[better].astype(kind) * span - place
        found[query_ids[who][:, None] == ids[place]] = nothing
        best[who] = np.sort(np.concatenate([best[who], found], axis=1), axis=1)[:, -k:]

    for at in np.unique(first):
        score(np.flatnonzero(first == at), at)
    for at in range(len(starts)):
        score(np.flatnonzero(first != at), at)
    who, which = np.nonzero((best > nothing) & (best > needed[:, None] - span))
    ranked = best[who, which]
    place = (-ranked) % span
    return who, place.astype(np.int64), (ranked + place) // span


def _matrices(packed: pa.Table):
    """Identifiers and components of every packed matrix."""
    for ids, codes, dims, kind in zip(*(packed.column(n) for n in ("ids", "codes", "dims", "kind"))):
        ids = np.frombuffer(ids.as_buffer(), dtype=np.int64)
        yield ids, np.frombuffer(codes.as_buffer(), dtype=kind.as_py()).reshape(len(ids), dims.as_py())


def _search(k: int):
    limit = np.iinfo(np.int64)

    def search(asked: pa.Table, ranges: pa.Table) -> pa.Table:
        found = []
        for query_ids, queries in _matrices(asked):
            who, ids, scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
            least = np.full(len(query_ids), limit.min)
            for range_ids, codes in _matrices(ranges):
                new, place, reached = best_in_range(query_ids, queries, range_ids, codes, k, least=least)
                who, ids = np.concatenate([who, new]), np.concatenate([ids, range_ids[place]])
                scores = np.concatenate([scores, np.clip(reached, limit.min, limit.max).astype(np.int64)])
                order = np.lexsort((ids, ~scores, who))  # ~ turns the order around and never overflows
                who, ids, scores = who[order], ids[order], scores[order]
                rank = np.arange(len(who)) - np.searchsorted(who, who)
                least[who[rank == k - 1]] = scores[rank == k - 1]
                who, ids, scores = who[rank < k], ids[rank < k], scores[rank < k]
            found.append(pa.table({"query_id": query_ids[who], "vec_id": ids, "score": scores}))
        return pa.concat_tables(found) if found else pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})

    return search


def _parts(packed: DataFrame, wanted: int) -> int:
    """Into how many parts to deal packed matrices: ``wanted`` if there are as many, more if the parts would be too large."""
    blocks, size = packed.agg(F.count(F.lit(1)), F.sum(F.octet_length("codes").cast("long"))).first()
    return max(1, min(blocks, wanted), -(-(size or 0) // TILE_BYTES))


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors for every row that ``queries`` selects: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``.  Unusable vectors and rows without
    an identifier take no part; shorter vectors count as filled up with zeros.
    Queries and vectors are both dealt into parts of bounded size.  Each task searches one part of
    the vectors for one part of the queries, and what it found in earlier ranges rules out blocks of later ones.
    """
    codes = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = vectors.where(usable(vector) & (F.size(vector) > 0) & F.col(id_col).isNotNull())
    ranges = _packed(rows.select(F.col(id_col).cast("long").alias("id"), codes.alias("codes")), RANGE_VECTORS)
    asked = _packed(rows.where(queries).select(F.col(id_col).cast("long").alias("id"), codes.alias("codes")),
                    QUERY_VECTORS)
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    across = _parts(ranges, math.isqrt(tasks) + 1)
    down = _parts(asked, -(-tasks // across))

    def dealt(packed: DataFrame, tile: Column, copies: int):
        """Every matrix in each of the tiles that need it, grouped by tile."""
        return (packed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).withColumn("tile", tile)
                .drop("copy", "number").repartition(across * down, "tile").groupBy("tile"))

    hits = dealt(asked, F.col("number") % down * across + F.col("copy"), across).cogroup(
        dealt(ranges, F.col("copy") * across + F.col("number") % across, down)).applyInArrow(_search(k), HITS_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
