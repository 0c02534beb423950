"""Marked stretches of a text: ``array<struct<kind, start, end>>`` in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "spans array<struct<kind:string,start:int,end:int>>"


def in_order(found: list[tuple[str, int, int]], kinds: list[str]) -> list[tuple[str, int, int]]:
    """Spans by start, then in the order of ``kinds``."""
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def joined(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def only(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def digest(spans: Column, kinds: list[str]) -> Column:
    """SHA-256 of the joined spans of these kinds, in lower-case hex."""
    return F.sha2(joined(only(spans, kinds)), 256)


def count(spans: Column, kind: str) -> Column:
    return F.size(only(spans, [kind])).cast("long")
