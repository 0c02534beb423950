"""Compression of vectors to one byte per part (product quantisation), in exact integers.

Vectors are cut into parts, and each part position learns a codebook by Lloyd's
algorithm.  Most assignments need no distances, by Drake's and Hamerly's adaptive bounds:
every part keeps its ``b`` closest entries with a lower bound of the distance to each,
one outer bound for all other entries and an upper bound for its own.  When entries move, the
bounds move by as much.  Only where they no longer settle the closest entry are
distances computed, first to the listed entries, then to all, as integers.
``b`` shrinks when the end of the lists is hardly used.

The lists and bounds are stored with the vectors after every round, and a round's
sums come out of the same pass, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored

# Scaled components stay below this, so that a squared distance fits 64 bits.
LARGEST = 1 << 27
# Entries at the end of the lists that settle fewer searches than this share are dropped.
RARE = 0.01
STATE_SCHEMA = "vector binary, near binary, bounds binary, sums array<long>"


class Compressed(NamedTuple):
    """``codes``: kept columns, ``code`` (a byte per part) and ``error``; ``codebooks``: part, entry, component."""
    codes: DataFrame
    codebooks: list[list[list[int]]]


def _up(x: np.ndarray) -> np.ndarray:
    """As 32-bit floats, never below ``x``."""
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each of its entries (points x entries x components)."""
    total = np.zeros(entries.shape[:2], dtype=np.int64)
    for i in range(points.shape[1]):
        total += (points[:, i, None] - entries[:, :, i]) ** 2
    return total


class Lists:
    """The closest entries of some parts: ``near`` (the own entry first) and ``bounds``.

    ``bounds`` holds the upper bound of the own distance, the lower bounds of the
    other listed entries, and the outer bound.
    """

    def __init__(self, near: np.ndarray, bounds: np.ndarray) -> None:
        self.near, self.bounds = near, bounds

    @classmethod
    def unknown(cls, points: int, b: int) -> Lists:
        return cls(np.zeros((points, b), np.uint8), np.full((points, b + 1), -np.inf, np.float32))

    def cut(self, b: int) -> None:
        """Keep ``b`` entries; what bounds the others becomes part of the outer bound."""
        if b < self.near.shape[1]:
            outer = self.bounds[:, b:].min(axis=1, keepdims=True)
            self.near, self.bounds = self.near[:, :b], np.concatenate([self.bounds[:, :b], outer], axis=1)

    def move(self, part: np.ndarray, moved: np.ndarray) -> None:
        """Loosen the bounds by how far each entry ``moved`` (parts x entries)."""
        by = moved[part[:, None], self.near]
        self.bounds[:, 0] = _up(self.bounds[:, 0] + by[:, 0])
        self.bounds[:, 1:-1] = _down(self.bounds[:, 1:-1] - by[:, 1:])
        self.bounds[:, -1] = _down(self.bounds[:, -1] - moved.max(axis=1)[part])

    def settle(self, points: np.ndarray, part: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
        """Find every point's closest entry; returns how often each place of the lists held it, and none did."""
        b, entries = self.near.shape[1], codebooks.shape[1]
        used = np.zeros(b + 1, dtype=np.int64)
        least = self.bounds[:, 1:].min(axis=1)
        open_ = np.flatnonzero(~(self.bounds[:, 0] < least))
        own = squared(points[open_], codebooks[part[open_], self.near[open_, 0]][:, None])[:, 0]
        self.bounds[open_, 0] = _up(np.sqrt(own))
        open_ = open_[~(self.bounds[open_, 0] < least[open_])]

        listed = self.near[open_]
        found = squared(points[open_], codebooks[part[open_, None], listed])
        order = np.lexsort((listed, found), axis=1)  # ties to the lower entry
        found = np.take_along_axis(found, order, axis=1)
        sure = _up(np.sqrt(found[:, 0])) < self.bounds[open_, -1]
        used[:b] = np.bincount(order[sure, 0], minlength=b)
        self.near[open_[sure]] = np.take_along_axis(listed, order, axis=1)[sure]
        self.bounds[open_[sure], 0] = _up(np.sqrt(found[sure, 0]))
        self.bounds[open_[sure], 1:-1] = _down(np.sqrt(found[sure, 1:]))

        open_ = open_[~sure]
        used[b] = len(open_)
        found = squared(points[open_], codebooks[part[open_]])
        order = np.argsort(found, axis=1, kind="stable")
        found = np.sqrt(np.take_along_axis(found, order, axis=1))
        self.near[open_] = order[:, :b]
        self.bounds[open_, 0] = _up(found[:, 0])
        self.bounds[open_, 1:-1] = _down(found[:, 1:b])
        self.bounds[open_, -1] = _down(found[:, b]) if b < entries else np.inf
        return used


def _matrix(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    """Binary cells of equal length as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(rows, -1)


def _cells(matrix: np.ndarray, rows: int) -> pa.Array:
    """The matrix's rows, dealt to ``rows`` binary cells."""
    cells = np.ascontiguousarray(matrix).reshape(rows, -1)
    return pa.array([row.tobytes() for row in cells], pa.binary())


def _read(scale: int):
    """Vectors as scaled integers."""
    def read(batches):
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), _cells(np.floor(scale * values).astype(np.int32), batch.num_rows)],
                    names=["kept", "vector"])
    return read


def _round(codebooks: np.ndarray, moved: np.ndarray | None, before: int, b: int):
    """Assign every part, and end each task with the sums of its parts by entry and the use of the lists."""
    parts, entries, width = codebooks.shape

    def assign(batches):
        sums, used, kind = np.zeros((parts * entries, width + 1), dtype=np.int64), np.zeros(b + 1, np.int64), None
        for batch in batches:
            rows, kind = batch.num_rows, batch.schema.field(0).type
            if not rows:
                continue
            points = _matrix(batch.column(1), np.int32, rows).reshape(-1, width).astype(np.int64)
            part = np.tile(np.arange(parts), rows)
            if moved is None:
                lists = Lists.unknown(len(points), b)
            else:
                lists = Lists(_matrix(batch.column(2), np.uint8, rows).reshape(-1, before).copy(),
                              _matrix(batch.column(3), np.float32, rows).reshape(-1, before + 1).copy())
                lists.move(part, moved)
                lists.cut(b)
            used += lists.settle(points, part, codebooks)
            label = part * entries + lists.near[:, 0]
            sums[:, 0] += np.bincount(label, minlength=len(sums))
            for i in range(width):  # exact: a batch's sums stay far below 2^53
                sums[:, i + 1] += np.bincount(label, points[:, i], minlength=len(sums)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _cells(lists.near, rows), _cells(lists.bounds, rows),
                 pa.nulls(rows, pa.list_(pa.int64()))], names=["kept", "vector", "near", "bounds", "sums"])
        if kind is not None:
            none = pa.nulls(1, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind), none, none, none, pa.array([[*sums.ravel().tolist(), *used.tolist()]])],
                names=["kept", "vector", "near", "bounds", "sums"])
    return assign


def _coded(codebooks: np.ndarray, moved: np.ndarray, b: int):
    """The last assignment: codes and exact errors."""
    parts, _, width = codebooks.shape

    def code(batches):
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            points = _matrix(batch.column(1), np.int32, rows).reshape(-1, width).astype(np.int64)
            part = np.tile(np.arange(parts), rows)
            lists = Lists(_matrix(batch.column(2), np.uint8, rows).reshape(-1, b).copy(),
                          _matrix(batch.column(3), np.float32, rows).reshape(-1, b + 1).copy())
            lists.move(part, moved)
            lists.settle(points, part, codebooks)
            label = lists.near[:, 0]
            error = squared(points, codebooks[part, label][:, None]).reshape(rows, parts).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), _cells(label, rows), pa.array(error)],
                                             names=["kept", "code", "error"])
    return code


def compress(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding",
             keep: list[str | Column] | None = None, parts: int = 8, entries: int = 16, rounds: int = 6,
             scale: int = 4096) -> Compressed:
    """Learn one codebook per part position from all vectors, and code every vector.

    Components become ``floor(scale * x)``.  Codebooks start as the parts of the vectors with the
    smallest identifiers (NULL last); each round assigns every part to its nearest entry, ties to the
    lower one, and replaces each entry by the floor of its parts' mean; unused entries stay.
    Codebooks of fewer vectors than ``entries`` are shorter.

    Left out are vectors that are NULL or empty, that hold NULL, non-finite or very large components
    (from 2^27 once scaled), or that differ in length from the first one.  The length must be divisible by
    ``parts``.  Repeated rows stay repeated.  ``keep``: columns to return (default: the identifier).
    """
    if not 0 < entries <= 256 or rounds < 1:
        raise ValueError("use 1 to 256 entries, for a code is one byte, and at least one round")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x * F.lit(float(scale))) >= LARGEST))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad)
    columns = [F.col(c) if isinstance(c, str) else c for c in keep or [id_col]]
    rows = usable.select(F.struct(*columns).alias("kept"), F.col(vector).cast("array<double>").alias("values"),
                         F.col(id_col).alias("id"))
    order = [F.col("id").asc_nulls_last(), "values"]
    length = F.size("values")
    first = rows.orderBy(*order).select(length).first()
    size = first[0] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    rows = rows.where(length == size)
    start = np.array([r[0] for r in rows.orderBy(*order).limit(entries).select("values").collect()] or [[0.0] * size])
    codebooks = np.floor(scale * start).astype(np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)

    kept = rows.schema["kept"]
    state = rows.select("kept", "values").mapInArrow(
        _read(scale), T.StructType([kept, T.StructField("vector", T.BinaryType())]))
    schema = T.StructType([T.StructField("kept", kept.dataType), *T.StructType.fromDDL(STATE_SCHEMA)])
    before = b = min(len(start), max(2, len(start) // 4))
    moved = None
    for _ in range(rounds):
        state = stored(state.mapInArrow(_round(codebooks, moved, before, b), schema), "vector-codes")
        sums = (state.where("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "x"))
                .groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)"))).orderBy("at").collect())
        state = state.where("sums IS NULL").drop("sums")
        total = [int(s[1]) for s in sums] or [0] * (codebooks.size + codebooks[:, :, 0].size + b + 1)
        before, used = b, total[-(b + 1):]
        while b > 2 and sum(used[b - 1:before]) <= RARE * sum(used):
            b -= 1
        codebooks, old = _replaced(codebooks, total), codebooks
        moved = _up(np.sqrt(((codebooks - old) ** 2).sum(axis=2))).astype(np.float64)
    out = T.StructType([kept, *T.StructType.fromDDL("code binary, error long")])
    return Compressed(state.mapInArrow(_coded(codebooks, moved, before), out).select("kept.*", "code", "error"),
                      codebooks.tolist())


def _replaced(codebooks: np.ndarray, total: list[int]) -> np.ndarray:
    """Every entry as the floor of its parts' mean; ``total`` holds its count and sums."""
    width = codebooks.shape[2]
    new = codebooks.reshape(-1, width).copy()
    for i in range(len(new)):
        count, *sums = total[i * (width + 1):(i + 1) * (width + 1)]
        if count:
            new[i] = [s // count for s in sums]
    return new.reshape(codebooks.shape)
