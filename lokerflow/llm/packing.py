"""Packing documents into training sequences of fixed length, best fit under conflicts.

Documents longer than a sequence are cut; what is left over is packed.  Open
sequences are ordered by the room they have left and carry two bitmaps: the
sources and the duplicate clusters they hold.  A piece goes to the tightest
sequence with enough room that has no copy of it and not too much of its source;
the search moves on to the next roomier sequence until one is compatible.
Where too few sources are left to fill the sequences, the rest is packed again
without regard to sources; copies stay apart always.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import WORD, map_texts

CAPACITY = 2048
# Share of a sequence that several pieces of one source may fill.
SOURCE_SHARE = 0.5
# Sequences filled less than this are packed again when sources run out.
WELL_FILLED = 0.95
# Pieces packed together in one task; sequences never span two such groups.
GROUP_PIECES = 4096
PIECES_SCHEMA = "pieces array<struct<piece:int,start:int,end:int,n_words:int>>"

_WORD = re.compile(WORD)


def cut(text: str, capacity: int) -> list[tuple[int, int, int, int]]:
    """Pieces of at most ``capacity`` words that cover every word: number, start, end, words.

    Start and end are code points; white space between two pieces goes with
    neither.  A text without words has no piece.
    """
    n = len(text.encode().split())
    if not n:
        return []
    if n <= capacity:
        return [(0, 0, len(text), n)]
    words = [m.span() for m in _WORD.finditer(text)]
    return [(i // capacity, words[i][0], words[min(i + capacity, n) - 1][1], min(capacity, n - i))
            for i in range(0, n, capacity)]


def _fill(order: list[int], sizes: list[int], sources: list[int], clusters: list[int], capacity: int,
          source_words: int) -> list[list[int]]:
    """Put the pieces into sequences in the given order; sources and clusters are numbers, used as bits."""
    room: list[tuple[int, int]] = []  # (words left, sequence), ascending
    held: list[list[int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    words: dict[tuple[int, int], int] = {}  # of a source in a sequence
    for piece in order:
        size, source, cluster = sizes[piece], sources[piece], 1 << clusters[piece]
        for at in range(bisect_left(room, (size, -1)), len(room)):
            target = room[at][1]
            if not held_clusters[target] & cluster and (
                    not held_sources[target] >> source & 1 or words[target, source] + size <= source_words):
                left = room.pop(at)[0]
                break
        else:
            target, left = len(held), capacity
            held.append([])
            held_sources.append(0)
            held_clusters.append(0)
        held[target].append(piece)
        held_sources[target] |= 1 << source
        held_clusters[target] |= cluster
        words[target, source] = words.get((target, source), 0) + size
        if left > size:
            insort(room, (left - size, target))
    return held


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int = CAPACITY,
             source_share: float = SOURCE_SHARE) -> list[int]:
    """Number of the sequence for each piece, largest pieces first.

    Sequences that the limit on sources leaves poorly filled are taken apart and
    packed without it, if that takes fewer of them.
    """
    numbers = [{x: i for i, x in enumerate(dict.fromkeys(xs))} for xs in (sources, clusters)]
    bits = [numbers[0][x] for x in sources], [numbers[1][x] for x in clusters]
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    held = _fill(order, sizes, *bits, capacity, int(capacity * source_share))
    full, poor = [], []
    for pieces in held:
        (full if sum(sizes[i] for i in pieces) >= WELL_FILLED * capacity else poor).append(pieces)
    left = {i for pieces in poor for i in pieces}
    again = _fill([i for i in order if i in left], sizes, *bits, capacity, capacity)
    if len(again) < len(poor):
        held = full + again
    chosen = [0] * len(sizes)
    for sequence, pieces in enumerate(held):
        for i in pieces:
            chosen[i] = sequence
    return chosen


def pack(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
         cluster: Column | None = None, capacity: int = CAPACITY, source_share: float = SOURCE_SHARE,
         group_pieces: int = GROUP_PIECES, with_text: bool = True, merged: DataFrame | None = None) -> DataFrame:
    """Training sequences, one row per piece: sequence, position in it, document, piece and its bounds.

    ``cluster`` names a document's group of copies, by default documents with
    equal texts.  ``merged`` joins groups to larger ones, such as those of near
    copies: one row ``(cluster, whole)`` for each.  Documents without words
    (NULL texts too) have nothing to pack and no row; repeated rows are pieces
    of their own; NULL sources count as one source.  Pieces are dealt out
    evenly, so no source or group of copies can fill a task, and each task packs
    a bounded number of them.
    """
    cluster = F.xxhash64(text) if cluster is None else cluster
    kept = [F.col(id_col).alias("id"), F.col(source).alias("source"), cluster.alias("cluster")]
    kept += [F.col(text).alias("whole")] if with_text else []
    pieces = (map_texts(docs, text, kept, PIECES_SCHEMA, lambda t: (cut(t, capacity),))
              .select("*", F.explode("pieces").alias("p")).select("id", "source", "cluster", "p.*", *(
                  [F.expr("substring(whole, p.start + 1, p.end - p.start)").alias("text")] if with_text else [])))
    if merged is not None:
        pieces = pieces.join(merged, "cluster", "left").withColumn("cluster", F.coalesce("whole", "cluster")).drop("whole")
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack_group(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("number", ignore_index=True)
        sources = part["source"].astype(object).where(part["source"].notna(), None)
        part["sequence"] = best_fit(part["n_words"].tolist(), sources.tolist(), part["cluster"].tolist(),
                                    capacity, source_share)
        part["sequence"] += part["group"].astype("int64") * (1 << 32)
        part["position"] = part.groupby("sequence").cumcount().astype("int32")
        return part[names]

    names = ["sequence", "position", "id", "source", "piece", "start", "end", "n_words", *["text"] * with_text]
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))
    kinds = dict(pieces.dtypes) | {"sequence": "bigint", "position": "int"}
    packed = dealt.groupBy("group").applyInPandas(pack_group, ", ".join(f"`{n}` {kinds[n]}" for n in names))
    return packed.withColumnRenamed("id", id_col)
