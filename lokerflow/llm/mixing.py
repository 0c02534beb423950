"""Mixing sources to target weights, with overlapping sources and bounded repetition.

Documents are first added up by membership pattern, the set of sources they
belong to.  A minimum-cost flow routes each pattern's words to the quotas of
its sources; using a document again costs more each time.  The patterns' shares
then turn into documents by a seeded order.  Only one row per pattern reaches
the driver, never documents.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .flow import FlowGraph
from .storage import stored
from .text import row_marks, whole_row, word_count

MAX_USES = 3
# Price of a word's first, second and later uses; convex, so repeats are spread evenly.
USE_COSTS = [0, 1, 3, 6, 10, 15, 21, 28]
SLICE_BITS = 12


def weighted_targets(sizes: dict, weights: dict, max_uses: int = MAX_USES) -> dict:
    """Words wanted from each source.

    The total of all sizes is shared out by weight.  A source gives at most
    ``max_uses`` times its size; what it cannot give is shared among the
    others by weight until nobody is above that limit.
    """
    targets, open_, rest = {}, {s for s in sizes if sizes[s] > 0}, float(sum(sizes.values()))
    while open_:
        unit = rest / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > max_uses * sizes[s]}
        for s in full or open_:
            targets[s] = float(max_uses * sizes[s]) if full else unit * weights[s]
        rest -= sum(targets[s] for s in full)
        open_ -= full or set(open_)
    return {s: targets.get(s, 0.0) for s in sizes}


def route(capacity: dict[str, int], targets: dict, max_uses: int = MAX_USES) -> dict[str, int]:
    """Words to take from each pattern (a JSON list of sources) so that every source meets its target."""
    graph = FlowGraph()
    uses = {}
    for pattern, words in sorted(capacity.items()):
        uses[pattern] = [graph.add("words", ("pattern", pattern), words, USE_COSTS[i]) for i in range(max_uses)]
        for source in json.loads(pattern):
            graph.add(("pattern", pattern), ("source", source), words * max_uses)
    for source, words in targets.items():
        graph.add(("source", source), "mix", round(words))
    graph.send("words", "mix")
    return {pattern: sum(map(graph.used, arcs)) for pattern, arcs in uses.items()}


def _pattern(sources: Column) -> Column:
    return F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"})


def _place(docs: DataFrame, seed: int) -> Column:
    """The document's place in the seeded order: a hash of its whole row."""
    return F.xxhash64(F.lit(seed), next(iter(row_marks(docs).values())))


def _cutoffs(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """Up to which place each pattern's documents are taken once more: ``(pattern, cutoff)``.

    Slices of the seeded order are added up first; only the slice in which the
    wanted number of words is reached is looked at document by document.
    """
    part = F.shiftright("place", 64 - SLICE_BITS)
    slices = sized.groupBy("pattern", part.alias("part")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("pattern").orderBy("part")
    reached = (slices.withColumn("upto", F.sum("words").over(upto)).join(wanted, "pattern")
               .where("upto - words <= extra and upto > extra")
               .select("pattern", "part", (F.col("extra") - F.col("upto") + F.col("words")).alias("missing")))
    last = (sized.withColumn("part", part).join(reached, ["pattern", "part"])
            .groupBy("pattern", "part", "missing", "place").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(Window.partitionBy("pattern", "part").orderBy("place"))))
    # A document counts if more than half of it fits, which lands nearest to the target.
    fits = F.max(F.when(2 * F.col("upto") - F.col("words") <= 2 * F.col("missing"), F.col("place")))
    before = F.try_subtract(F.shiftleft(F.col("part"), 64 - SLICE_BITS), F.lit(1))
    return last.groupBy("pattern", "part").agg(fits.alias("fits")).select(
        "pattern", F.coalesce("fits", before).alias("cutoff"))


class Mixture:
    """How often each document of ``docs`` is used in a mix.

    ``memberships`` is a column with the array of sources a document belongs
    to; NULL is a source like any other.  ``weights`` maps the sorted list of
    sources (by code point, NULL last) to their weights.
    """

    def __init__(self, docs: DataFrame, memberships: Column, weights, text: str = "text",
                 keep: list[str] = (), max_uses: int = MAX_USES, seed: int = 7) -> None:
        spark = docs.sparkSession
        self.docs, self.memberships, self.seed = docs, memberships, seed
        self.sized = stored(docs.select(*keep, _pattern(memberships).alias("pattern"), _place(docs, seed).alias("place"),
                                        word_count(text).alias("size")), "sized-documents")
        capacity = {r["pattern"]: r["words"] for r in
                    self.sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
        sizes: dict = {}
        for pattern, words in capacity.items():
            for source in json.loads(pattern):
                sizes[source] = sizes.get(source, 0) + words
        ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
        self.sizes = sizes
        self.targets = weighted_targets(sizes, dict(zip(ordered, weights(ordered))), max_uses)
        taken = route(capacity, self.targets, max_uses)
        rows = [(p, taken[p] // w if w else 0, taken[p] % w if w else 0) for p, w in capacity.items()]
        wanted = spark.createDataFrame(rows, "pattern string, uses long, extra long")
        self.plan = stored(wanted.join(_cutoffs(self.sized, wanted.where("extra > 0")), "pattern", "left")
                           .select("pattern", "uses", "cutoff"), "mixture")

    def _with_uses(self, rows: DataFrame) -> DataFrame:
        more = F.coalesce(F.col("place") <= F.col("cutoff"), F.lit(False)).cast("long")
        return rows.join(self.plan, "pattern").withColumn("uses", F.col("uses") + more)

    def uses(self) -> DataFrame:
        """One row per document: the kept columns, ``pattern``, ``size`` and ``uses``."""
        return self._with_uses(self.sized).drop("cutoff", "place")

    def documents(self) -> DataFrame:
        """The mixed corpus: every document as often as it is used, with all its columns."""
        rows = self.docs.select(whole_row(self.docs).alias("row"), _pattern(self.memberships).alias("pattern"),
                                _place(self.docs, self.seed).alias("place"))
        return (self._with_uses(rows).where("uses > 0")
                .select("row", F.explode(F.sequence(F.lit(1), F.col("uses").cast("int")))).select("row.*"))


def cycled(*weights: int):
    """Weights for any list of sources: these, repeated in order."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]
