"""Headline figures of many selections from tiles of postings.

All postings of a company lie in one tile, so even the numbers of different companies add
up over the tiles.  A tile is sorted by province, category and salary, and a selection reads from it only the
stretches that it keeps.  Bundles of selections meet every tile in a task of its own.
"""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the scoring to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_ROWS = 1 << 18
BUNDLE = 2048
TEXTS, NUMBERS = ["prov", "classification", "company"], ["n_rows", "n_titles", "avg_salary", "min_salary", "max_salary"]
TILE_SCHEMA = ", ".join([*(f"{c} array<string>, {c}_at binary" for c in TEXTS), *(f"{c} binary" for c in NUMBERS)])
FIGURES_SCHEMA = ("selection long, has_rows boolean, n_rows long, n_titles long, salaries double, companies long, "
                  "min_salary long, max_salary long")
# Stands for a missing salary, below all that a selection can ask for.
NONE = -(1 << 62)


def _pack(batches):
    """All rows of a partition as one tile."""
    parts = list(batches)
    if sum(part.num_rows for part in parts):
        rows, out = pa.Table.from_batches(parts).combine_chunks(), {}
        for name in TEXTS:
            coded = pa.concat_arrays(rows.column(name).chunks).dictionary_encode()
            out[name] = pa.array([coded.dictionary.to_pylist()], pa.list_(pa.string()))
            # 0 stands for none; the values count from 1.
            places = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int32) + 1
            out[f"{name}_at"] = pa.array([places.astype(np.int32).tobytes()], pa.binary())
        for name in NUMBERS:
            out[name] = pa.array([rows.column(name).cast(pa.int64()).fill_null(NONE).to_numpy().tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))


class Tile:
    """Rows sorted by salary within each province, each category, each pair of them, and all."""

    def __init__(self, row: dict):
        self.provinces, self.categories = ({v: i + 1 for i, v in enumerate(row[c])} for c in TEXTS[:2])
        prov, category, company = (np.frombuffer(row[f"{c}_at"], np.int32) for c in TEXTS)
        numbers = {c: np.frombuffer(row[c], np.int64) for c in NUMBERS}
        self.width, n = len(self.categories) + 1, len(prov)
        # Place 0 stands for all provinces or categories.
        keys = np.concatenate([prov.astype(np.int64) * self.width + category, prov.astype(np.int64) * self.width,
                               category, np.zeros(n, np.int64)])
        order = np.lexsort((np.tile(numbers["avg_salary"], 4), keys))
        found, starts = np.unique(keys[order], return_index=True)
        self.spans = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), 4 * n])))
        order %= n
        self.company, self.companies = company[order], len(row["company"]) + 1
        self.salary, self.most = numbers["avg_salary"][order], numbers["max_salary"][order]
        least = numbers["min_salary"][order]
        self.least = np.where(least == NONE, -NONE, least)
        rows, titles = numbers["n_rows"][order], numbers["n_titles"][order]
        known = np.where(self.salary == NONE, 0, self.salary).astype(np.float64)
        self.sums = [np.concatenate([[0], np.cumsum(c)]) for c in (rows, titles, known * rows)]

    def figures(self, one: dict) -> tuple:
        """Figures of one selection, in the order of the result's columns."""
        picked = [[0] if one[name] is None else [places[v] for v in set(one[name]) if v in places]
                  for name, places in (("provinces", self.provinces), ("classifications", self.categories))]
        low = NONE + 1 if one["salary_lo"] is None else max(one["salary_lo"], NONE + 1)
        high = -NONE if one["salary_hi"] is None else one["salary_hi"]
        any_row, sums, least, most, seen = False, [0, 0, 0.0], -NONE, NONE, np.zeros(self.companies, bool)
        for prov, category in product(*picked):
            start, end = self.spans.get(prov * self.width + category, (0, 0))
            any_row |= end > start
            a, b = (start + int(np.searchsorted(self.salary[start:end], v, side)) for v, side in ((low, "left"), (high, "right")))
            if a < b:
                sums = [s + (c[b] - c[a]) for s, c in zip(sums, self.sums)]
                least, most = min(least, self.least[a:b].min()), max(most, self.most[a:b].max())
                seen[self.company[a:b]] = True
        return (one["selection"], any_row, int(sums[0]), int(sums[1]), float(sums[2]), int(np.count_nonzero(seen[1:])),
                None if least == -NONE else int(least), None if most == NONE else int(most))


def _meet(batches):
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
    names = [part.split()[0] for part in FIGURES_SCHEMA.split(", ")]
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            tile = Tile(row)
            found = zip(*map(tile.figures, row["selections"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(found, kinds)], names=names)


def selection_figures(selections: DataFrame, cells: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Figures of every selection, a row per tile: counts and sums to be added up, least and greatest salaries.

    ``selections``: ``(selection, provinces, classifications, salary_lo, salary_hi)``, a null standing for no
    limit; ``cells``: postings added up by province, category, salary and company, read twice.
    """
    parallel = selections.sparkSession.sparkContext.defaultParallelism
    tiles = (cells.select(*TEXTS, *NUMBERS).repartition(-(-cells.count() // tile_rows) or 1, "company")
             .mapInArrow(_pack, TILE_SCHEMA).checkpoint(eager=True))
    n = max(parallel, -(-selections.count() // BUNDLE))
    bundles = (selections.groupBy(F.pmod(F.xxhash64("selection"), F.lit(n)).alias("bundle"))
               .agg(F.collect_list(F.struct(*selections.columns)).alias("selections")).repartition(n, "bundle"))
    return tiles.join(bundles.select("selections").hint("shuffle_replicate_nl")).mapInArrow(_meet, FIGURES_SCHEMA)
