"""Remove lines that many documents repeat, with levelled sorted runs of line hashes.

Every batch of documents adds one run: its line hashes in order, each with the number of
documents that hold it. When a level has ``fanout`` runs they are compacted into one run of
the next level, so few runs are read however many batches came. The lines of all documents
are then anti-joined with the frequent hashes of the runs by merging.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text import SPACES, ascii_lower, stage, text_key

HASH = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: case of A to Z and outer white space do not matter."""
    return F.btrim(ascii_lower(line), F.lit(SPACES))


def line_hashes(docs: DataFrame, doc_id: str, text: str, batches: int) -> DataFrame:
    """One row per line with a 128-bit hash of its key; the hash of a blank line is null."""
    lines = F.posexplode_outer(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    keys = (
        docs.select(F.col(doc_id).alias("id"), text_key(text).alias("text_key"), lines.alias("pos", "line"))
        .select("id", "text_key", "pos", line_key(F.col("line")).alias("key"))
    )
    filled = F.col("key") != ""
    return keys.select(
        "id", "text_key", "pos",
        F.when(filled, F.xxhash64("key")).alias("hash_a"),
        F.when(filled, F.xxhash64(F.lit("second"), "key")).alias("hash_b"),
        F.pmod("text_key", F.lit(batches)).cast("int").alias("batch"),
    )


class LineRuns:
    """The levelled runs. Each holds line hashes in order, with ``n_docs`` and the smallest id ``first``."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add the run of one batch. A line counts once for each document that holds it."""
        once = lines.where(F.col("hash_a").isNotNull()).select("id", "text_key", *HASH).distinct()
        run = once.groupBy(*HASH).agg(F.count("*").alias("n_docs"), F.min("id").alias("first"))
        self._put(run, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stage(run.sortWithinPartitions(*HASH), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merged(full), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy(*HASH).agg(
            F.sum("n_docs").alias("n_docs"), F.min("first").alias("first"))

    def frequent(self, min_docs: int) -> DataFrame:
        """Hashes of the lines that at least ``min_docs`` documents hold, each with its first document."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n_docs") >= min_docs).select(*HASH, "first")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, doc_id: str = "doc_id", text: str = "text",
                        batches: int = 4, fanout: int = 4, keep_first: bool = False) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line goes from every document when at least ``min_docs`` documents hold it; with
    ``keep_first`` it stays in the one with the smallest id. Blank lines always stay. A null text
    counts as one empty line and comes back empty. Rows that share id and text count as one
    document, and each gets the same result. Columns ``n_lines`` and ``n_dropped`` of the input
    are replaced.
    """
    lines = stage(line_hashes(docs, doc_id, text, batches), "line-hashes")
    runs = LineRuns(fanout)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    frequent = runs.frequent(min_docs).hint("merge")
    if keep_first:
        same = [lines[h] == frequent[h] for h in HASH]
        staying = lines.join(frequent, [*same, ~F.col("id").eqNullSafe(F.col("first"))], "left_anti")
    else:
        staying = lines.join(frequent, HASH, "left_anti")
    kept = staying.groupBy(F.col("id").alias("_tk_id"), F.col("text_key").alias("_tk_key")).agg(
        F.array_sort(F.collect_set("pos")).alias("_tk_kept")
    )
    split = docs.withColumns({
        "_tk_text_key": text_key(text),
        "_tk_lines": F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
    })
    same = F.col(doc_id).eqNullSafe(F.col("_tk_id")) & (F.col("_tk_text_key") == F.col("_tk_key"))
    joined = split.join(kept, same, "left").withColumn(
        "_tk_kept", F.coalesce("_tk_kept", F.array().cast("array<int>"))
    )
    out = joined.withColumns({
        text: F.array_join(F.transform("_tk_kept", lambda p: F.get("_tk_lines", p)), "\n"),
        "n_lines": F.size("_tk_lines").cast("long"),
        "n_dropped": (F.size("_tk_lines") - F.size("_tk_kept")).cast("long"),
    })
    return out.select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
