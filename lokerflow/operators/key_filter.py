"""A compact set of keys that tells, ahead of a costly step, which rows it needs.

The set is a Bloom filter: every key sets a few hashed bits, built with Spark's bitmap
aggregate.  It takes ten bits a key, reaches the tasks as a scalar, and lets
every key of the set through and about one in a hundred others.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 10
HASHES = 7
BITMAP_BITS = 1 << 15  # of one bitmap of the aggregate
# A larger filter would cost more to send to every executor than it saves.
MOST_BYTES = 64 << 20


def _places(key: Column, bitmaps: int) -> list[Column]:
    """The bits of a key, as numbers over all bitmaps."""
    size = F.lit(bitmaps * BITMAP_BITS)
    first, step = F.pmod(F.xxhash64(key), size), F.pmod(F.xxhash64(key, F.lit(1)), size)
    return [(first + step * i) % size for i in range(HASHES)]


def key_filter(keys: DataFrame, key: str, most_bytes: int = MOST_BYTES):
    """A function from a Column to whether its value may be among ``keys``.

    Repeated keys do no harm; NULL is never among them.  Returns None when
    the filter would be larger than ``most_bytes``.
    """
    wanted = keys.where(F.col(key).isNotNull()).select(F.col(key).alias("key"))
    bitmaps = max(1, -(-wanted.count() * BITS_PER_KEY // BITMAP_BITS))
    if bitmaps * BITMAP_BITS // 8 > most_bytes:
        return None
    places = wanted.select(F.explode(F.array(*_places(F.col("key"), bitmaps))).alias("at"))
    filled = places.groupBy((F.col("at") / BITMAP_BITS).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.col("at") % BITMAP_BITS).alias("bits"))
    every = keys.sparkSession.range(bitmaps).select(F.col("id").cast("int").alias("part")).join(filled, "part", "left")
    ordered = F.array_sort(F.collect_list(F.struct("part", F.coalesce("bits", F.lit(b"\0" * (BITMAP_BITS // 8))).alias("bits"))))
    bits = every.agg(ordered["bits"].alias("bits")).scalar()

    def may_hold(value: Column) -> Column:
        def is_set(at: Column) -> Column:
            part, place = (at / BITMAP_BITS).cast("int"), at % BITMAP_BITS
            byte = F.substring(F.get(bits, part), (place / 8).cast("int") + 1, F.lit(1))
            return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1

        return value.isNotNull() & reduce(and_, map(is_set, _places(value, bitmaps)))

    return may_hold
