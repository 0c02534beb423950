"""Suggest a category for every posting from the words of its title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import broadcast_if_small, shared_dir
from ..schemas import POSTING_KEY

SMOOTHING = 0.1


def _title_words(title: str) -> Column:
    """Distinct words of a title in lower case; none for NULL."""
    words = F.filter(F.split(F.lower(title), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.coalesce(F.array_distinct(words), F.array().cast("array<string>"))


def _likelihood(counts: Column, size: Column, words: Column, matched: Column, vocabulary: Column) -> Column:
    """Naive Bayes: log of the category's rows times the shares of them that hold each word (smoothed).

    ``counts`` sums the logs of smoothed counts over the ``matched`` words.
    """
    rest = (words - matched) * F.log(F.lit(SMOOTHING))
    return F.round(F.log(size) + counts + rest - words * F.log(size + F.lit(SMOOTHING) * vocabulary), 9)


def suggest_categories(postings: DataFrame) -> DataFrame:
    """Every posting with the category that the words of its title point to (naive Bayes).

    A posting is judged by what postings with another (title, company) pair teach: the rows of
    its own pair are taken out of all counts.  So suggestions can be held against the stored categories.
    Candidates are the categories that share a word with the title;
    titles without a known word get the commonest category.  NULL only when no posting has a category.
    What is learned per word is small, so it goes to the titles, and a title's candidates are made and ranked where it lies.
    """
    shared_dir(postings.sparkSession)
    pairs = postings.groupBy(*POSTING_KEY).agg(F.count(F.lit(1)).alias("rows")).select(
        *POSTING_KEY, _title_words("job_titles").alias("words"))
    own = postings.where("classification <> ''").groupBy(*POSTING_KEY, F.col("classification").alias("category")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("words", _title_words("job_titles"))
    sizes = broadcast_if_small(own.groupBy("category").agg(F.sum("n").alias("size")).checkpoint(eager=True))
    vocabulary = pairs.select(F.explode("words").alias("word")).distinct().agg(F.count(F.lit(1))).scalar()
    counts = broadcast_if_small(own.select("category", "n", F.explode("words").alias("word")).groupBy("word", "category")
                                .agg(F.sum("n").alias("count")).checkpoint(eager=True))
    total = F.size("words")

    # Each distinct set of title words with its categories, best first.
    smoothed = F.log(F.col("count") + F.lit(SMOOTHING))
    ranked = (pairs.select("words").distinct().select("words", F.explode("words").alias("word")).join(counts, "word")
              .groupBy("words", "category").agg(F.sum(smoothed).alias("counts"), F.count(F.lit(1)).alias("matched"))
              .join(sizes, "category")
              .select("words", F.struct(_likelihood(F.col("counts"), F.col("size"), total, F.col("matched"), vocabulary)
                                        .alias("score"), "category").alias("one"))
              .groupBy("words").agg(F.sort_array(F.collect_list("one"), asc=False).alias("ranked")))

    # The categories of a pair's own rows, judged without these rows.
    left, others = F.col("count") - F.col("n"), F.col("size") - F.col("n")
    judged = (own.select(*POSTING_KEY, "category", "n", "words", F.explode_outer("words").alias("word"))
              .join(counts, ["word", "category"], "left").join(sizes, "category")
              .groupBy(*POSTING_KEY, "category", "words", others.alias("others"))
              .agg(F.sum(F.log(left + F.lit(SMOOTHING))).alias("counts"), F.max(left).alias("left")))
    score = _likelihood(F.col("counts"), F.col("others"), total, total, vocabulary)
    mine = judged.groupBy(*POSTING_KEY).agg(
        F.collect_list("category").alias("held"),
        F.max(F.when((F.col("left") > 0) & (F.col("others") > 0), F.struct(score.alias("score"), "category"))).alias("mine"),
        F.max(F.when(F.col("others") > 0, F.struct(F.col("others").alias("size"), "category"))).alias("common"))

    # The commonest categories, one more than any pair holds, so one of them is always another's.
    most = mine.agg(F.max(F.size("held"))).first()[0] or 0
    leaders = sizes.orderBy(F.desc("size"), F.desc("category")).limit(most + 1).collect()
    commonest = F.array(*[F.struct(F.lit(r["size"]).alias("size"), F.lit(r["category"]).alias("category")) for r in leaders]
                        ).cast("array<struct<size: bigint, category: string>>")

    def best(ranking: Column, own_one: str) -> Column:
        """The category of the best entry that is not the pair's own, or of its own one as judged without it."""
        other = F.get(F.filter(ranking, lambda x: ~F.array_contains(F.coalesce("held", F.array().cast("array<string>")),
                                                                    x["category"])), F.lit(0))
        return F.greatest(other, F.col(own_one))["category"]

    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in POSTING_KEY]
    mine = mine.withColumnsRenamed({c: f"own_{c}" for c in POSTING_KEY})
    chosen = pairs.join(mine, same, "left").join(ranked, "words", "left").select(
        *[F.col(c).alias(f"own_{c}") for c in POSTING_KEY],
        F.coalesce(best(F.col("ranked"), "mine"), best(commonest, "common"), F.get(commonest, F.lit(0))["category"])
        .alias("suggested"))
    return postings.join(chosen, same, "left").select(*POSTING_KEY, "classification", "suggested")
