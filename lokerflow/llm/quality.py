"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Every document gets a vector of transformed text statistics.  Within each
language and source, a minimum-covariance-determinant estimate finds the centre
and spread of the most compact share of the vectors, which junk cannot shift.
Documents far from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import map_texts, whole_row

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
FEATURES = ["word_length", "symbols", "capitals", "punctuation", "dup_lines", "repeats"]
STATS_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                + ", ".join(f"{f} double" for f in FEATURES))
# Least standard deviation of each transformed statistic that counts as a real difference.
FLOORS = [0.10, 0.08, 0.06, 0.05, 0.15, 0.15]
# Share of the vectors that the estimate rests on, and steps towards it.
CORE_SHARE, STEPS = 0.75, 6
# Quantiles of the statistics at which the search for the most compact share starts, and
# steps after which only the start with the smallest determinant goes on.
STARTS, TRIAL_STEPS = [0.5, 0.25, 0.75], 2
# Groups with fewer rows are judged by the estimate of their whole language, or of all languages.
LEAST_ROWS = 200
# Words at which a document's distance counts half: short texts scatter by chance.
HALF_WEIGHT_WORDS = 60
# Standard score of the distance beyond which a document is an outlier.
CUTOFF = 4.0

_UPPER = np.arange(65, 91)
_PUNCTUATION = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur at least twice, first occurrences included."""
    if len(words) <= size:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - size + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    places: dict[tuple, list[int]] = {}
    for at in np.flatnonzero(np.isin(mixed, twice)).tolist():  # hashes only propose
        places.setdefault(tuple(words[at:at + size]), []).append(at)
    starts = np.array([at for found in places.values() if len(found) > 1 for at in found], dtype=np.int64)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(size):
        covered[starts + i] = True
    return int(covered.sum())


def text_statistics(text: str) -> tuple:
    """Counts of one text and the transformed statistics that outliers are judged by."""
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        symbols = sum(data.count(c) for c in SYMBOLS)
        return 0, 0, symbols, 0, 0, *[0.0] * len(FEATURES)
    ascii_counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    word_chars = len(text) - int(ascii_counts[9:14].sum() + ascii_counts[32])
    symbols = int(ascii_counts[list(SYMBOLS)].sum())
    lines = [line for line in text.split("\n") if line.encode().split(None, 1)]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    return (n, word_chars, symbols, dup_lines, repeats,
            math.log(word_chars / n), math.sqrt(symbols / n),
            math.sqrt(ascii_counts[_UPPER].sum() / word_chars),
            math.sqrt(ascii_counts[_PUNCTUATION].sum() / word_chars),
            math.sqrt(dup_lines / len(lines)), math.sqrt(repeats / n))


def failed_limits() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _chi2_point(z: float, p: int) -> float:
    """Chi-square point with ``p`` degrees of freedom at standard score ``z`` (Wilson-Hilferty)."""
    return p * (1 - 2 / (9 * p) + z * math.sqrt(2 / (9 * p))) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance of the row's statistics from its group's centre."""
    d = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    p = len(d)
    total = F.lit(0.0)
    for i in range(p):
        inner = F.lit(0.0)
        for j in range(p):
            inner = inner + F.col("precision")[i * p + j] * d[j]
        total = total + d[i] * inner
    return total


def _estimate(parts):
    """Centre, inverse covariance and log-determinant of the covariance for each group and start, from their sums."""
    p = len(FEATURES)
    floor = np.diag(np.square(FLOORS))
    for part in parts:
        centres, precisions, sizes = [], [], []
        for n, sums, products in zip(part["n"], part["sums"], part["products"]):
            centre = np.asarray(sums) / n
            spread = np.asarray(products).reshape(p, p) / n - np.outer(centre, centre)
            centres.append(centre.tolist())
            precisions.append(np.linalg.inv(spread + floor).ravel().tolist())
            sizes.append(float(np.linalg.slogdet(spread + floor)[1]))
        yield pd.DataFrame({"stratum": part["stratum"], "start": part["start"], "log_det": sizes,
                            "centre": centres, "precision": precisions})


def _fit(core: DataFrame) -> DataFrame:
    sums = F.array(*[F.sum(f) for f in FEATURES])
    products = F.array(*[F.sum(F.col(f) * F.col(g)) for f in FEATURES for g in FEATURES])
    return (core.groupBy("stratum", "start").agg(F.count("*").alias("n"), sums.alias("sums"), products.alias("products"))
            .mapInPandas(_estimate, "stratum string, start int, log_det double, centre array<double>, "
                         "precision array<double>"))


def strata(stats: DataFrame, least_rows: int = LEAST_ROWS) -> DataFrame:
    """The groups that judge and are taught by each language and source: ``(lang, source, stratum, teaches)``.

    A source with at least ``least_rows`` documents in a language is judged by its own estimate, others by
    that of all documents in their language, or if these are too few, of all documents.
    ``teaches`` lists all estimates that a document takes part in, as far as they are needed.
    """
    counts = stats.where("not base_failed").groupBy("lang", "source").count()
    by_lang = counts.groupBy("lang").agg(F.sum("count").alias("lang_rows"), (F.min("count") < least_rows).alias("small"))
    named = counts.join(by_lang.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")))
    own, lang, every = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")
    few = F.col("lang_rows") < least_rows
    any_few = by_lang.agg(F.coalesce(F.max(few), F.lit(False))).first()[0]
    return named.select(
        "lang", "source", F.when(F.col("count") >= least_rows, own).when(~few, lang).otherwise(every).alias("stratum"),
        F.array_compact(F.array(F.when(F.col("count") >= least_rows, own), F.when(F.col("small") & ~few, lang),
                                F.when(F.lit(any_few), every))).alias("teaches"))


def outlier_model(stats: DataFrame) -> DataFrame:
    """Centre, inverse covariance and distance limit for each language and source.

    Starts from the coordinate-wise medians and quartiles, then repeats
    concentration steps: keep the nearest share of each group, estimate anew.
    After the first steps, the start with the smallest determinant goes on
    alone.  Each step is two
    aggregations over the narrow statistics, pre-aggregated in every task, so
    a group may hold any share of the rows.
    """
    groups = stored(strata(stats), "strata")
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    taught = groups.select(F.col("lang").alias("l"), F.col("source").alias("s"), F.explode("teaches").alias("stratum"))
    rows = stats.where("not base_failed").join(taught, same).select("stratum", *FEATURES)
    quantiles = [F.percentile_approx(f, STARTS, 1000) for f in FEATURES]
    starts = F.array(*[F.array(*[q[i] for q in quantiles]) for i in range(len(STARTS))])
    flat = np.diag(1 / np.square(FLOORS)).ravel().tolist()
    model = (rows.groupBy("stratum").agg(starts.alias("starts"))
             .select("stratum", F.posexplode("starts").alias("start", "centre"), F.array(*map(F.lit, flat)).alias("precision")))
    for step in range(1, STEPS + 1):
        far = rows.join(stored(model, "outlier-model"), "stratum").withColumn("distance", _distance())
        reach = far.groupBy("stratum", "start").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("reach"))
        core = far.join(stored(reach, "outlier-reach"), ["stratum", "start"]).where("distance <= reach")
        model = _fit(core)
        if step == TRIAL_STEPS:
            best = F.min_by(F.struct("start", "centre", "precision"), F.struct("log_det", "start"))
            model = model.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*")
    model = stored(model.select("stratum", "centre", "precision"), "outlier-model")
    far = rows.join(model, "stratum").withColumn("distance", _distance())
    p = len(FEATURES)
    scale = F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / _chi2_point(0.0, p))
    limits = far.groupBy("stratum").agg((scale * _chi2_point(CUTOFF, p)).alias("limit"))
    return stored(groups.drop("teaches").join(model.join(limits, "stratum"), "stratum", "left"), "outlier-model")


def judged(stats: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``outlier_distance`` and ``kept``."""
    named = model.withColumnsRenamed({"lang": "__l", "source": "__s"})
    same = F.col("lang").eqNullSafe(F.col("__l")) & F.col("source").eqNullSafe(F.col("__s"))
    weight = F.col("n_words") / (F.col("n_words") + HALF_WEIGHT_WORDS)
    far = stats.join(named, same, "left").withColumn("outlier_distance", weight * _distance())
    # Every language and source with a document that passes the limits has an estimate.
    kept = ~F.col("base_failed") & (F.col("outlier_distance") <= F.col("limit"))
    return far.withColumn("kept", F.coalesce(kept, F.lit(False))).drop("__l", "__s", "stratum", "centre", "precision", "limit")


def document_statistics(docs: DataFrame, keep: list) -> DataFrame:
    """The ``keep`` columns with language, source, counts, transformed statistics and ``base_failed``."""
    return (map_texts(docs, "text", [*keep, F.col("lang").alias("lang"), F.col("source").alias("source")],
                      STATS_SCHEMA, text_statistics).withColumn("base_failed", failed_limits()))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, counts, ``base_failed``, ``outlier_distance`` and ``kept``.

    NULL texts count as empty and fail; NULL languages and sources form groups
    of their own.
    """
    stats = stored(document_statistics(docs, [F.col(id_col).alias("id")]), "text-statistics")
    found = judged(stats, outlier_model(stats))
    return found.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "outlier_distance")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the limits and are no outliers, with all their columns.

    The first pass over the texts only fits the estimates; the second judges
    each row where it lies, so no text is shuffled.
    """
    model = outlier_model(stored(document_statistics(docs, []), "text-statistics"))
    rows = document_statistics(docs, [whole_row(docs).alias("__row")])
    return judged(rows, model).where("kept").select("__row.*")
