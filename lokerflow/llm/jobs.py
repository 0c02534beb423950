"""One function per result over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    credentials, decontamination, lm_scoring, mixing, packing, personal_data as pii, quality, simhash, spans,
    token_alignment, token_counts, topk_search, vector_codes, warc,
)
from ..config import broadcast_if_small


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    found = simhash.near_duplicate_classes(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and all spans."""
    found = pii.personal_data(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[spans.count(F.col("spans"), k).alias(f"n_{k}") for k in pii.BASE_KINDS],
                        spans.digest(F.col("spans"), pii.BASE_KINDS).alias("base_sha256"),
                        spans.joined(F.col("spans")).alias("spans"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, and all spans with linked credential parts."""
    found = credentials.secrets(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[spans.count(F.col("spans"), k).alias(f"n_{k}") for k in credentials.BASE_KINDS],
                        spans.digest(F.col("spans"), credentials.BASE_KINDS).alias("base_sha256"),
                        spans.joined(F.col("spans")).alias("spans"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1 in turn."""
    docs = _table(spark, tables_dir, "documents")
    mix = mixing.Mixture(docs, F.array("source"), mixing.cycled(5, 2, 1), keep=["doc_id", "source"])
    by_source = spark.createDataFrame([(s, mix.sizes[s], mix.targets[s]) for s in mix.sizes],
                                      "name string, source_size long, target double")
    return (mix.uses().join(by_source, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken")))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words, none of which holds two near copies."""
    docs = _table(spark, tables_dir, "documents")
    copies = simhash.near_duplicate_classes(docs, extra={"cluster": F.xxhash64("text")})
    merged = copies.select("cluster", F.col("root").alias("whole")).distinct()
    return packing.pack(docs, merged=merged, with_text=False)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the archive's records."""
    path, archive = warc.deduplicated_archive(_table(spark, tables_dir, "pages"))
    return warc.read_archive(spark, path, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def masked_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document before and after its personal data is masked."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), pii.masking_edits)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return lm_scoring.pseudo_likelihood(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches for every vector whose number is divisible by 20, among all others."""
    return topk_search.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as eight codes of 16 entries each, with its error and that of all vectors of its label."""
    coded = vector_codes.compress(_table(spark, tables_dir, "embeddings"), keep=["vec_id", "label"])
    rows = coded.codes
    by_label = rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    listed = ",".join(str(x) for entries in coded.codebooks for entry in entries for x in entry)
    return (rows.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.sha2(F.lit(listed), 256).alias("codebooks_sha256")))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document: common groups, overlaps, and how usual each overlap is."""
    aligned = token_alignment.align(_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.usual_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def find_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark's items."""
    found = decontamination.benchmark_overlaps(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
