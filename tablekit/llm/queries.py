"""The corpus operators applied to whole tables: jobs of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import (
    decontaminate,
    exact_dedup,
    language,
    line_dedup,
    ngram_join,
    packing,
    passages,
    sharding,
    toxicity,
    whitening,
)
from tablekit.session import configure_session
from tablekit.sources.tables import read_table


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    configure_session(spark)
    return exact_dedup.find_copies(read_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and a digest of what is left once repeated lines are gone."""
    configure_session(spark)
    left = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every document's benchmark words and a digest of the items they come from."""
    configure_session(spark)
    marked = decontaminate.mark_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated",
    )


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards cut from a Hilbert curve over source, language and arrival."""
    configure_session(spark)
    placed = sharding.shard_documents(read_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    configure_session(spark)
    found = language.identify_language(read_table(spark, root, "documents"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    configure_session(spark)
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies: three-word shingles, at least 90 percent alike."""
    configure_session(spark)
    return ngram_join.near_duplicate_groups(read_table(spark, root, "documents"), size=3, percent=90)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of text in training sequences of 8,192 characters."""
    configure_session(spark)
    return packing.pack_documents(read_table(spark, root, "documents")).drop("text")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened coordinates of every embedding."""
    configure_session(spark)
    placed = whitening.whiten(read_table(spark, root, "embeddings"))
    return placed.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words inside repeated passages of 35 words or more, and a digest of the rest."""
    configure_session(spark)
    left = passages.cut_repeated_passages(read_table(spark, root, "documents"), size=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
