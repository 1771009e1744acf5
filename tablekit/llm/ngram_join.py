"""Exact Jaccard similarity join of documents on word shingles, and the groups it links.

Two sets can only be similar enough if they share one of the first few shingles in a common
order with rare ones first. Documents therefore meet on these prefix shingles only. Pairs whose
lengths, positions in the order or spread over the hash range rule out the similarity go, and
each pair left is compared in full once.

Large groups of near copies would meet in all pairs. So documents with the same set are joined
as one first, and then every document is compared with one hub of each prefix shingle. Shingles
whose documents are all linked by then need no pairs; elsewhere only documents of different
groups are compared. No link between groups is lost, and pairs inside a group are not built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.folds import chunks_of
from tablekit.llm.shingles import mix, shingle_sets
from tablekit.llm.text import discard, release_shuffles, stage

#: Shingle frequencies are counted in this many hash buckets, so the table of counts has a fixed size.
FREQUENCY_BUCKETS = 1 << 18
#: Hash ranges in which the sizes of two sets are compared.
RANGES = 64
#: 256 bits that hold, for each remainder of the hash, whether an odd number of shingles has it.
PARITY = [f"parity_{i}" for i in range(4)]
#: Texts are turned into sets this many at a time.
ROWS = 256
#: Up to this many ids of about 16 bytes are broadcast to pick their texts; more are joined by a shuffle of all texts.
MAX_BROADCAST_IDS = 2_000_000


def shingle_frequencies(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How many documents hold the shingles of each hash bucket, over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for block in chunks_of(ROWS)(batches):
            for found in shingle_sets(block["text"], size):
                np.add.at(total, (found % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64), 1)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    summed = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(FREQUENCY_BUCKETS, np.int64)
    out[summed["bucket"]] = summed["n"]
    return out


def prefix_rows(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """Per document the size of its set, a 128-bit name of the set, and its prefix shingles."""
    frequency = shingle_frequencies(docs, text, size)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in chunks_of(ROWS)(batches):
            rows = []
            for found in shingle_sets(block["text"], size):
                n = len(found)
                prefix = n + (-n * percent // 100) + (n > 0)
                often = frequency[(found % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)]
                first = np.lexsort((found, often))[:prefix]
                ranges = np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=RANGES)
                odd = np.bincount((found & np.uint64(255)).astype(np.int64), minlength=256) & 1
                rows.append((
                    *np.packbits(odd.astype(np.uint8)).view(np.int64).tolist(), n, found.sum(dtype=np.uint64).view(np.int64), mix(found).sum(dtype=np.uint64).view(np.int64),
                    found[first].view(np.int64), ranges.astype(np.int32),
                ))
            out = pd.DataFrame(rows, columns=[*PARITY, "n", "set_a", "set_b", "prefix", "ranges"])
            yield out.assign(doc_id=block["doc_id"].array)[["doc_id", *out.columns]]

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        describe,
        f"doc_id long, {', '.join(f'{c} long' for c in PARITY)}, n long, set_a long, set_b long, prefix array<long>, ranges array<int>",
    )


def _may_be_similar(percent: int) -> Column:
    """Length and suffix filters for the pair of documents ``l`` and ``r``.

    A shingle that only one set holds flips one parity bit, so the sets differ by at least as many
    shingles as bits. That is quick to tell and sharp for short texts. The sizes by hash range
    are slower to compare but also rule out long texts.
    """
    both = F.col("l_n") + F.col("r_n")
    length = F.least("l_n", "r_n") * 100 >= F.greatest("l_n", "r_n") * percent
    apart = F.aggregate(
        F.zip_with("l_ranges", "r_ranges", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    flipped = sum(F.bit_count(F.col(f"l_{c}").bitwiseXOR(F.col(f"r_{c}"))) for c in PARITY)
    allowed = both - 2 * _needed(both, percent)
    return length & (flipped <= allowed) & (apart <= allowed)


def _needed(both: Column, percent: int) -> Column:
    """Shingles that sets of together ``both`` must share: |x & y| >= p / (1 + p) (|x| + |y|)."""
    return F.ceil(both * percent / (100 + percent) - 1e-6)


def _reachable(percent: int) -> Column:
    """Positional filter: a shared shingle leaves room for enough others before and after it."""
    most = F.least("l_pos", "r_pos") + 1 + F.least(
        F.col("l_n") - F.col("l_pos") - 1, F.col("r_n") - F.col("r_pos") - 1)
    return most >= _needed(F.col("l_n") + F.col("r_n"), percent)


def _side(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"{side}_{c}" if c != "token" else c) for c in columns])


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    pairs = stage(pairs.distinct(), "pairs")
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    if involved.count() <= MAX_BROADCAST_IDS:
        involved = F.broadcast(involved)
    few = stage(texts.join(involved, "doc_id", "left_semi"), "pair-texts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in chunks_of(ROWS)(batches):
            left = list(shingle_sets(block["l_text"], size))
            right = list(shingle_sets(block["r_text"], size))
            same = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
            union = [len(x) + len(y) - n for x, y, n in zip(left, right, same, strict=True)]
            yield block.loc[[100 * n >= percent * u for n, u in zip(same, union, strict=True)], ["a", "b"]]

    left = few.select(F.col("doc_id").alias("a"), F.col("text").alias("l_text"))
    right = few.select(F.col("doc_id").alias("b"), F.col("text").alias("r_text"))
    release_shuffles(pairs.sparkSession)
    links = stage(pairs.join(left, "a").join(right, "b").mapInPandas(compare, "a long, b long"), "links")
    discard(pairs, few)
    return links


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100. ``component_id`` is the smallest id reachable by links, the
    document's own included. A document without words, or without text, is linked with nothing.
    Rows that share an id are one document with the links of all of them. A row without an id
    takes the group of the texts equal to its own, and has none if there are none.
    """
    rows = stage(prefix_rows(docs, doc_id, text, size, percent), "prefixes")
    name = ["n", "set_a", "set_b"]
    classes = stage(rows.where("n > 0").groupBy(*name).agg(F.min("doc_id").alias("node")), "classes")
    nodes = classes.where("node is not null").select(F.col("node").alias("doc_id"), *name)
    sets = stage(rows.join(nodes, ["doc_id", *name], "left_semi").dropDuplicates(["doc_id", *name]), "sets")
    named = stage(rows.select("doc_id", *name), "set-names")
    discard(rows)
    release_shuffles(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    tokens = sets.select("doc_id", F.posexplode_outer("prefix").alias("pos", "token"))
    hubs = tokens.groupBy("token").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    shared = stage(tokens.join(hubs.where("hub <> last").select("token", "hub"), "token"), "shared-tokens")
    star = shared.where("doc_id <> hub").select(F.col("hub").alias("l_doc_id"), F.col("doc_id").alias("r_doc_id")).distinct()
    for side in ("l", "r"):
        star = star.join(_side(sets, side, "doc_id", "n", "ranges", *PARITY), f"{side}_doc_id")
    star = star.where(_may_be_similar(percent)).select(F.col("l_doc_id").alias("a"), F.col("r_doc_id").alias("b"))
    links = verified(star, texts, size, percent)

    groups = connected_components(links)
    grouped = shared.drop("hub").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    open_tokens = grouped.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("token")
    left = grouped.join(open_tokens, "token", "left_semi").join(sets.select("doc_id", "n", "ranges", *PARITY), "doc_id")
    left = stage(left, "open-tokens")
    discard(shared, sets)
    columns = ("token", "doc_id", "n", "pos", "component", "ranges", *PARITY)
    rest = _side(left, "l", *columns).join(_side(left, "r", *columns), "token").where(
        (F.col("l_component") < F.col("r_component")) & _reachable(percent) & _may_be_similar(percent)
    ).select(F.col("l_doc_id").alias("a"), F.col("r_doc_id").alias("b"))
    links = links.unionAll(verified(rest, texts, size, percent))
    discard(left)

    groups = connected_components(links)
    found = classes.join(groups, "node", "left").select(*name, F.coalesce("component", "node").alias("component_id"))
    return named.join(found, name, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
