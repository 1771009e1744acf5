"""Exact duplicates through an extendible-hash index kept in shared files.

Texts count as equal when they are identical after all white space is deleted.

1. Documents are grouped by hash and by the text itself, so bytes are compared and two
   texts with one hash stay apart. Copies within a task collapse before the shuffle.
2. A directory of hash prefixes doubles until no bucket holds more than ``capacity`` hashes.
   One owner task writes each bucket; entries with the same hash form a chain.
3. Every document looks up its hash and takes the chain entry of its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text import stage

#: Deleted before texts are compared.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def squeezed(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE_RUN, "")


def split_buckets(counts: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """Buckets as (local depth, prefix) over a histogram of ``depth``-bit prefixes.

    Starts with one bucket. An overfull bucket splits on its next bit, which doubles the
    directory when the bucket was as deep as the directory. At ``depth`` splitting ends: a
    bucket that is still overfull stays whole.
    """
    todo, buckets = [(0, 0, counts)], []
    while todo:
        local, prefix, held = todo.pop()
        if local == depth or sum(held.values()) <= capacity:
            buckets.append((local, prefix))
            continue
        halves: tuple[dict, dict] = ({}, {})
        for leaf, n in held.items():
            halves[(leaf >> (depth - local - 1)) & 1][leaf] = n
        todo += [(local + 1, prefix * 2 + bit, halves[bit]) for bit in (0, 1)]
    return sorted(buckets)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                capacity: int = 20_000, hash_bits: int = 64) -> DataFrame:
    """The index: one row per hash with its bucket and the chain of texts that have it.

    Each chain entry holds the text's SHA-256, the id of the document that stays and the
    size of the group. ``hash_bits`` shortens the hash.
    """
    key = F.shiftrightunsigned(F.xxhash64(squeezed(text)), 64 - hash_bits)
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"),
        squeezed(text).alias("squeezed"),
        key.alias("key"),
    )
    # Of equal texts the longest original stays, then the smallest id: ~id falls as id rises.
    groups = rows.groupBy("key", "squeezed").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id"))).alias("best"),
    )
    entries = stage(groups.select(
        "key",
        F.struct(
            F.sha2("squeezed", 256).alias("text_sha256"),
            F.bitwise_not("best.id").alias("keep_id"),
            "group_size",
        ).alias("entry"),
    ), "exact-entries")
    # Hashes are spread evenly, so few buckets need more than a few bits over the mean depth.
    depth = min(hash_bits, max(1, entries.count() // capacity).bit_length() + 4)
    prefix = F.shiftrightunsigned("key", hash_bits - depth)
    counts = {r[0]: r[1] for r in entries.groupBy(prefix.alias("prefix")).count().collect()}
    buckets = split_buckets(counts, depth, capacity)
    leaves = [
        (leaf, number)
        for number, (local, top) in enumerate(buckets)
        for leaf in range(top << (depth - local), (top + 1) << (depth - local))
    ]
    directory = docs.sparkSession.createDataFrame(leaves, "prefix long, bucket int")
    placed = entries.withColumn("prefix", prefix).join(directory, "prefix")
    owned = placed.groupBy("bucket", "key").agg(F.collect_list("entry").alias("chain"))
    return stage(owned.repartition(len(buckets), "bucket").sortWithinPartitions("bucket", "key"), "exact-index")


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                capacity: int = 20_000, hash_bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the document that stays of all with an equal text: the one with the most
    characters, then the smallest id. A null text counts as empty. Rows that repeat an id and
    a text count as copies and are kept or dropped together. A row without an id stays only
    if its whole group has none. An empty table gives an empty result.
    """
    index = build_index(docs, doc_id, text, capacity, hash_bits)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.shiftrightunsigned(F.xxhash64(squeezed(text)), 64 - hash_bits).alias("key"),
        F.sha2(squeezed(text), 256).alias("text_sha256"),
    )
    found = rows.join(index, "key").select(
        "doc_id", "text_sha256",
        F.filter("chain", lambda e: e.text_sha256 == F.col("text_sha256"))[0].alias("entry"),
    )
    return found.select(
        "doc_id",
        F.col("entry.keep_id").alias("keep_id"),
        F.col("entry.group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("entry.keep_id")).alias("kept"),
        "text_sha256",
    )
