"""Postings and names that are almost the same: reworded titles, and names with a typing error.

Both are joins on equality, so no two texts are compared unless they share
something that all near pairs must share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import broadcast_if_small
from .market import words_of

SIMILARITY = 0.75
NAME_FIELDS = ("company", "city", "prov")


def _rare_words(titles: DataFrame, frequency: DataFrame, similarity: float) -> DataFrame:
    """``(company, words, word)`` for the words of which a similar title holds one at least.

    Two sets of ``n`` words or so share most of them, so they also share one of the
    ``n - ceil(similarity * n) + 1`` that come first in any common order.
    The rarest words come first, which leaves few candidates.
    """
    sets = titles.select("company", "words").distinct()
    ranked = (sets.select("company", "words", F.explode("words").alias("word"))
              .join(broadcast_if_small(frequency), "word")
              .groupBy("company", "words").agg(F.array_sort(F.collect_list(F.struct("titles", "word"))).alias("ranked")))
    size = F.size("words")
    first = size - F.ceil(size * F.lit(similarity) - F.lit(1e-9)).cast("int") + 1
    return ranked.select("company", "words", F.explode(F.slice("ranked", F.lit(1), first)).alias("rare")).select(
        "company", "words", F.col("rare.word").alias("word"))


def reworded_reposts(staged: DataFrame, postings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """New postings whose title is a rewording of a stored one of the same company.

    Returns ``(job_titles, company, stored_title, similarity)``, with the share of words that two titles
    have in common, of those that either has.  Case, digits, punctuation and order do not count.
    A title is compared once however often it was scraped or stored, and titles with equal words are
    compared as one.
    """
    keys = ["job_titles", "company"]
    both = F.col("job_titles").isNotNull() & F.col("company").isNotNull()
    stored = postings.where(both).select(*keys).distinct()
    new = staged.where(both).select(*keys).distinct().join(stored, keys, "left_anti")
    new, stored = (t.withColumn("words", F.array_sort(words_of("job_titles"))).where(F.size("words") > 0)
                   for t in (new, stored))
    stored = stored.join(new.select("company").distinct(), "company", "left_semi")
    frequency = (new.select("words").unionByName(stored.select("words")).select(F.explode("words").alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("titles")))
    ours = _rare_words(new, frequency, similarity)
    theirs = _rare_words(stored, frequency, similarity).withColumnRenamed("words", "stored_words")
    least, most = F.least(F.size("words"), F.size("stored_words")), F.greatest(F.size("words"), F.size("stored_words"))
    pairs = (ours.join(theirs, ["company", "word"]).where(least >= most * F.lit(similarity) - F.lit(1e-9))
             .select("company", "words", "stored_words").distinct())
    common = F.size(F.array_intersect("words", "stored_words"))
    close = pairs.withColumn("similarity", common / (least + most - common)).where(F.col("similarity") >= similarity)
    return (close.join(new, ["company", "words"])
            .join(stored.select("company", F.col("words").alias("stored_words"), F.col("job_titles").alias("stored_title")),
                  ["company", "stored_words"])
            .select("job_titles", "company", "stored_title", "similarity"))


def plain_name(name: str | Column) -> Column:
    """A name in lower case, with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether one character inserted, deleted or replaced, or two neighbours swapped, turn one text into the other."""
    a, b = F.col(a), F.col(b)
    edits = F.levenshtein(a, b, 2)
    place = F.sequence(F.lit(1), F.char_length(a) - 1)

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                        F.substring(a, i + 2, F.char_length(a)))

    return (edits == 1) | ((edits == 2) & (F.char_length(a) == F.char_length(b)) & F.exists(place, lambda i: swapped(i) == b))


def near_names(names: DataFrame) -> DataFrame:
    """All pairs of names of one field that are one edit apart, in both directions.

    ``names`` holds ``(field, name)``, each once.  Two such names are equal once a
    character is left out of one or of both, so names are joined on what is left of them.
    """
    name, length = F.col("name"), F.char_length("name")
    without = F.transform(F.sequence(F.lit(1), length), lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, length))))
    left = names.select("field", "name", F.explode(F.array_distinct(
        F.concat(F.array(F.xxhash64(name)), without))).alias("rest"))
    right = left.withColumnRenamed("name", "near_name")
    pairs = left.join(right, ["field", "rest"]).where(F.col("name") < F.col("near_name")).select(
        "field", "name", "near_name").distinct().where(one_edit_apart("name", "near_name"))
    return pairs.unionByName(pairs.select("field", F.col("near_name").alias("name"), F.col("name").alias("near_name")))


def misspelt_names(postings: DataFrame, fields: tuple[str, ...] = NAME_FIELDS) -> DataFrame:
    """Names that one typing error turns into a name that is at least as common.

    Returns ``(field, name, near_name, row_count, near_count)``.  Names are
    compared in lower case and with single spaces; NULL and blank names are left out.
    """
    # Each stored spelling is counted before its name is put in plain form.
    counts = reduce(DataFrame.unionByName, [
        postings.groupBy(F.col(f).alias("spelling")).agg(F.count(F.lit(1)).alias("rows")).withColumn("field", F.lit(f))
        for f in fields])
    names = (counts.select("field", plain_name("spelling").alias("name"), "rows").where(F.col("name") != "")
             .groupBy("field", "name").agg(F.sum("rows").alias("row_count")))
    near = names.select("field", F.col("name").alias("near_name"), F.col("row_count").alias("near_count"))
    return (near_names(names.select("field", "name")).join(names, ["field", "name"]).join(near, ["field", "near_name"])
            .where("near_count >= row_count").select("field", "name", "near_name", "row_count", "near_count"))
