"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit per position of the shingles' 64-bit hashes: the
majority over all shingles of the text.  Two texts are near copies when their
fingerprints differ in at most ``max_distance`` bits.

Candidates come from deletion-variant signatures.  The 64 bits are cut into
so few segments that one segment of a linked pair differs in at most one bit
(two segments for three bits).  Every fingerprint is indexed under each
segment with each single bit left out; a linked pair then shares at least one
of these signatures exactly, so equality on signatures finds every link and a
bit count verifies it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored
from .text import map_texts, row_marks, whole_row

BITS = 64
# Fingerprints sharing one signature beyond this number get finer signatures.
GROUP_LIMIT = 1 << 17
LINK_SCHEMA = "a long, b long, crowded boolean"


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the whole text as a signed 64-bit integer.

    A-Z are lower-cased; words are runs of other than ASCII white space; each
    window of ``shingle`` words, repeats included, votes with the XXH64 (seed
    42) of its words joined by spaces.  A shorter text votes as one window; a
    text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        windows = [b" ".join(words)]
    else:
        windows = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in windows], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def _segments(low: int, high: int, max_distance: int) -> list[range]:
    """Cut bits low..high into segments of which one differs in at most one of ``max_distance`` bits."""
    parts = min(max(1, (max_distance + 2) // 2), high - low)
    edges = [low + (high - low) * i // parts for i in range(parts + 1)]
    return [range(edges[i], edges[i + 1]) for i in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def signature_masks(max_distance: int) -> dict[int, list[int]]:
    """The bits that each signature keeps, each with the finer masks for crowded signatures.

    A mask keeps one segment but one bit.  Its finer masks also keep one
    segment but one bit of the remaining positions, by the same argument.
    """
    masks = {}
    for segment in _segments(0, BITS, max_distance):
        whole = sum(1 << i for i in segment)
        rest = [i for i in range(BITS) if i not in segment]
        finer = []
        for part in _segments(0, len(rest), max_distance) if rest else []:
            kept = sum(1 << rest[i] for i in part)
            finer += [kept & ~(1 << rest[i]) for i in part]
        for i in segment:
            mask = whole & ~(1 << i)
            masks[_signed(mask)] = [_signed(mask | f) for f in finer]
    return masks


def _spanning_links(prints: np.ndarray, max_distance: int):
    """Links that connect whatever lies within the distance, without listing all pairs.

    Visits the fingerprints breadth first; each one is taken out of the pool
    when first reached, so a dense group costs little more than its size.
    """
    pool = prints
    while len(pool) > 1:
        frontier, pool = [pool[:1]], pool[1:]
        while frontier and len(pool):
            for at in frontier.pop():
                near = np.bitwise_count(pool ^ at) <= max_distance
                if near.any():
                    found = pool[near]
                    yield np.full(len(found), at), found
                    frontier.append(found)
                    pool = pool[~near]
                    if not len(pool):
                        return


def _link_batches(max_distance: int, limit: int | None):
    """Link fingerprints that share a signature; input is sorted by (mask, kept bits).

    Holds one signature's fingerprints at a time.  Beyond ``limit`` of them
    the rows pass on as ``crowded`` (mask, fingerprint) for finer signatures.
    """
    empty = np.zeros(0, dtype=np.uint64)

    def link(masks, prints):
        keys = prints & masks
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (masks[1:] != masks[:-1])])
        sizes = np.diff(np.r_[starts, len(prints)])
        two = starts[sizes == 2]
        a, b = prints[two], prints[two + 1]
        near = np.bitwise_count(a ^ b) <= max_distance
        found = [(a[near], b[near])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found += _spanning_links(prints[start:start + size], max_distance)
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])

    def rows(a, b, crowded):
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(np.full(len(a), crowded))],
            names=["a", "b", "crowded"])

    def batches(parts):
        masks, prints, passing = empty, empty, None
        for part in parts:
            m, p = (part.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1))
            masks, prints = np.concatenate([masks, m]), np.concatenate([prints, p])
            if not len(prints):
                continue
            if passing is not None:  # the rest of a crowded signature
                same = (masks == passing[0]) & (prints & masks == passing[1])
                if same.any():
                    yield rows(masks[same], prints[same], True)
                masks, prints = masks[~same], prints[~same]
                if not len(prints):
                    continue
                passing = None
            last = (masks == masks[-1]) & (prints & masks == prints[-1] & masks[-1])
            if not last.all():
                yield rows(*link(masks[~last], prints[~last]), False)
                masks, prints = masks[last], prints[last]
            if limit and len(prints) > limit:
                yield rows(masks, prints, True)
                passing, masks, prints = (masks[0], prints[0] & masks[0]), empty, empty
        if len(prints):
            yield rows(*link(masks, prints), False)

    return batches


def _longs(values) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _linked(signed: DataFrame, max_distance: int, limit: int | None) -> DataFrame:
    """Bring equal signatures together and link what they hold."""
    key = F.col("print").bitwiseAND(F.col("mask"))
    return (signed.repartition("mask", key).sortWithinPartitions("mask", key)
            .mapInArrow(_link_batches(max_distance, limit), LINK_SCHEMA))


def linked_fingerprints(prints: DataFrame, max_distance: int = 3, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has one distinct long column ``print``.  The links connect
    exactly the fingerprints that are connected by all pairs within the
    distance, but leave out pairs that others already connect.
    """
    masks = signature_masks(max_distance)
    signed = prints.select(F.explode(_longs(masks)).alias("mask"), "print")
    found = stored(_linked(signed, max_distance, group_limit).distinct(), "near-fingerprints")
    links = found.where("not crowded").select("a", "b")
    crowded = found.where("crowded")
    if any(masks.values()) and not crowded.isEmpty():
        finer = F.create_map(*[x for k, v in masks.items() for x in (F.lit(k).cast("long"), _longs(v))])
        again = crowded.select(F.explode(finer[F.col("a")]).alias("mask"), F.col("b").alias("print")).distinct()
        links = links.unionByName(_linked(again, max_distance, None).select("a", "b"))
    return links


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                           max_distance: int = 3, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, NULL only when no
    document of the component has an id.  NULL and word-less texts share
    fingerprint 0 and link like any other; repeated rows stay repeated.
    ``extra`` adds columns computed from the input rows.
    """
    extra = extra or {}
    rows = map_texts(docs, text, [F.col(id_col).alias("id"), *[c.alias(n) for n, c in extra.items()]],
                     "fingerprint long", lambda t: (fingerprint(t, shingle),))
    rows = stored(rows, "fingerprints")
    prints = stored(rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min("id").alias("first")),
                    "distinct-fingerprints")
    roots = components(linked_fingerprints(prints.select("print"), max_distance))
    members = (prints.join(roots, prints["print"] == roots["node"], "left")
               .select("print", "first", F.coalesce("root", "print").alias("root")))
    least = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(least, "root").select(F.col("print").alias("fingerprint"), "root", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_col), *extra, "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id.

    Documents without an id count as larger than any id.  Of rows that agree
    in every column one stays.  All columns are returned as they are.
    """
    marks = row_marks(docs)
    classes = near_duplicate_classes(docs, id_col, text, shingle, max_distance, marks)
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), *marks)
    first = classes.groupBy("root").agg(F.min(order).alias("first")).select(*[f"first.{m}" for m in marks])
    rows = docs.select(whole_row(docs).alias("row"), *[c.alias(m) for m, c in marks.items()])
    return rows.join(first, [*marks], "left_semi").dropDuplicates([*marks]).select("row.*")
