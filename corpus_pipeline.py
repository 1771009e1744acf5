"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written to the shared
folder and read again as the ``docs`` of the next one. All but the last return the columns of
the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import decontaminate, language, line_dedup, ngram_join, packing
from tablekit.llm.text import stage
from tablekit.session import configure_session
from tablekit.sources.tables import read_table


def keep_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text or without a letter.

    The network has a part in it only if some documents are labelled ``und`` themselves: then
    texts that it takes for such go too. Any other prediction keeps the document, and so does a
    corpus without labels, from which no network can be trained.
    """
    found = language.identify_language(docs)
    # A text with a letter has score 0 only if there was nothing to learn from.
    untrained = F.col("text").rlike(r"\p{L}") & (F.col("score") == 0)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) | untrained).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave lines that ten or more documents hold only in the first of them.

    Documents that are left without any text go, and ``n_chars`` follows the text.
    """
    left = line_dedup.drop_repeated_lines(docs, keep_first=True)
    filled = left.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return filled.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of documents with at least 80 percent equal five-word shingles keep the first.

    That is the one with the smallest id. Rows are told apart by all their columns, so neither
    rows that share an id nor those without one are taken for each other.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = ngram_join.near_duplicate_groups(rows, size=5, percent=80, doc_id="_row").distinct()
    members = stage(rows.select("_row", "doc_id").distinct().join(
        groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row"), "members")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first"))
    extra = members.join(first, "component_id").where("_row <> first").select("_row")
    return rows.join(extra, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences, one row per piece of text."""
    return packing.pack_documents(docs)


def _small_batches(function):
    """Hand long texts to Python workers a thousand at a time: memory outside the heap follows the batches."""
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return function(spark, docs, root)
    return run_stage


STAGES = [
    ("language", _small_batches(keep_known_language)),
    ("repeated lines", cut_repeated_lines),
    ("near copies", _small_batches(keep_one_of_near_copies)),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    configure_session(spark)
    docs = read_table(spark, root, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), name.replace(" ", "-"))
    return docs
