"""Shared helpers: running a function over every text of a table, and telling rows apart."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import spread_if_narrow

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

_INPUT = "__text"


def map_texts(df: DataFrame, text: str | Column, keep: Iterable[str | Column], schema: str,
              per_text: Callable[[str], tuple]) -> DataFrame:
    """Apply ``per_text`` to every whole text; returns the ``keep`` columns and its results.

    ``per_text`` gets '' for a NULL text and returns one value per field of
    ``schema``.  The input is read in Arrow batches; nothing is shuffled,
    except that a scan narrower than the cluster is spread first.
    """
    source = F.col(text) if isinstance(text, str) else text
    kept = spread_if_narrow(df.select(*keep, source.alias(_INPUT)))
    fields = T.StructType.fromDDL(schema)
    names = [f.name for f in fields]
    types = _arrow_types(fields)

    def batches(parts):
        for part in parts:
            rows = [per_text(t or "") for t in part.column(part.num_columns - 1).to_pylist()]
            made = [pa.array([r[i] for r in rows], type=kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], *made], names=[*part.schema.names[:-1], *names])

    out = T.StructType([*kept.schema.fields[:-1], *fields.fields])
    return kept.mapInArrow(batches, out)


def _arrow_types(fields: T.StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type
    return [to_arrow_type(f.dataType) for f in fields]


def whole_row(df: DataFrame) -> Column:
    """Every column of ``df`` as one struct, so that no name can clash with an operator's own."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns])


def row_marks(df: DataFrame) -> dict[str, Column]:
    """Two hashes over all columns of a row, 96 bits together, that tell different rows apart."""
    cells = [F.col(f"`{c.replace('`', '``')}`") for c in df.columns]
    cells += [c.isNull() for c in cells]
    return {"__mark": F.xxhash64(*cells), "__mark2": F.hash(*cells)}


def word_count(text: str | Column) -> Column:
    """Number of words in the whole text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
