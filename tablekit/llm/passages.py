"""Removes passages that occur more than once in a corpus.

A window of ``size`` words goes if the same words also start anywhere else. Counting all windows
would shuffle several times the corpus. So each window is filed under its anchor, the short run of
words in it with the smallest hash, and neighbouring windows with one anchor form a stretch. Equal
windows have equal anchors, which leaves three kinds of stretches:

- those whose anchor occurs once hold no repeated window;
- those that occur as a whole more than once are repeated throughout;
- the others share their anchor with different stretches, mostly at the ends of a repeated
  passage. Only their windows are counted one by one.

Counts are combined before each shuffle, so a passage that a third of all documents hold costs no
task more than another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.folds import chunks_of
from tablekit.llm.shingles import mix, text_words
from tablekit.llm.text import stage, text_key

#: Words in an anchor.
ANCHOR = 8
#: Texts are worked on this many at a time.
ROWS = 256
_STEP = np.uint64(0xD1342543DE82EF95)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = out * _STEP + words[k : k + len(out)]
    return mix(out)


def stretches(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor and content hash of each stretch of a text."""
    windows = _runs(words, size)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 4
    short = min(ANCHOR, size)
    anchors = _runs(words, short)
    spots = np.arange(len(windows)) + np.lib.stride_tricks.sliding_window_view(anchors, size - short + 1).argmin(axis=1)
    starts = np.flatnonzero(np.diff(spots, prepend=-1))
    whole = np.add.reduceat(windows, starts)
    counts = np.diff(starts, append=len(windows))
    return starts, counts, anchors[spots[starts]].view(np.int64), whole.view(np.int64)


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    """Rows are told apart by id and text; a null id equals a null id."""
    return left["doc_id"].eqNullSafe(right["row_id"]) & (left["text_key"] == right["row_key"])


def _joined(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "row_id", "text_key": "row_key"})
    return texts.join(found, _same_row(texts, found), how).drop("row_id", "row_key")


def _stretch_rows(texts: DataFrame, size: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in chunks_of(ROWS)(batches):
            parts = [stretches(text_words(text), size) for text in block["text"]]
            lengths = [len(part[0]) for part in parts]
            columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
            rows = block[["doc_id", "text_key"]].loc[block.index.repeat(lengths)].reset_index(drop=True)
            yield rows.assign(**dict(zip(["first", "windows", "anchor", "whole"], columns, strict=True)))

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(cut, f"doc_id {kind}, text_key long, first int, windows int, anchor long, whole long")


def _open_windows(texts: DataFrame, size: int) -> DataFrame:
    """One row for each window of the stretches listed in ``firsts`` and ``lengths``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in chunks_of(ROWS)(batches):
            parts = []
            for row in block.itertuples(index=False):
                hashes = _runs(text_words(row.text), size)
                places = np.concatenate([np.arange(f, f + n) for f, n in zip(row.firsts, row.lengths, strict=True)])
                parts.append(pd.DataFrame({
                    "place": places, "anchor": np.repeat(row.anchors, row.lengths),
                    "window": hashes[places].view(np.int64), "known": np.repeat(row.knowns, row.lengths)}))
            rows = block[["doc_id", "text_key"]].loc[block.index.repeat([len(p) for p in parts])].reset_index(drop=True)
            yield pd.concat([rows, pd.concat(parts, ignore_index=True)], axis=1)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(
        cut, f"doc_id {kind}, text_key long, place int, anchor long, window long, known boolean")


def repeated_ranges(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``first`` and ``windows``: runs of windows that also start elsewhere."""
    name = ["anchor", "whole", "windows"]
    rows = stage(_stretch_rows(texts, size), "stretches")
    kinds = stage(rows.groupBy(*name).agg(F.count("*").alias("n")), "stretch-kinds")
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    wanted = kinds.join(shared, "anchor").select(*name, (F.col("n") > 1).alias("known"), (F.col("kinds") > 1).alias("mixed"))
    found = stage(rows.join(wanted, name), "shared-stretches")

    listed = found.where("mixed").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("first", "windows", "anchor", "known")).alias("s")).select(
        "doc_id", "text_key", F.col("s.first").alias("firsts"), F.col("s.windows").alias("lengths"),
        F.col("s.anchor").alias("anchors"), F.col("s.known").alias("knowns"))
    # Equal rows meet each other's stretches too. Their windows are repeated anyway.
    windows = stage(_open_windows(_joined(texts, listed, "inner"), size), "open-windows")
    often = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    alone = windows.where("not known").join(often, ["anchor", "window"], "left_semi")
    return found.where("known").select("doc_id", "text_key", "first", "windows").unionAll(
        alone.select("doc_id", "text_key", "place", F.lit(1)))


def cut_repeated_passages(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word inside a run of ``size`` words that also starts anywhere else.

    "Elsewhere" is another place of the same text or any other row, an equal one included, so no copy
    of a passage stays. All runs are judged on the input. Words are runs of anything but white space,
    compared as they are.

    One row per row of ``docs``: the id, ``text`` (the words kept, joined by one space), ``n_words``
    (before) and ``n_removed``. A null or empty text has no words and becomes an empty one. Rows may
    share an id or lack one.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), F.col(text).alias("text"))
    marks = repeated_ranges(texts, size).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("first", "windows")).alias("s")).select(
        "doc_id", "text_key", F.col("s.first").alias("firsts"), F.col("s.windows").alias("lengths"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, firsts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, length in zip(texts, firsts, lengths, strict=True):
            words = _WORD.findall(text or "")
            change = np.zeros(len(words) + 1, np.int64)
            if first is not None:
                np.add.at(change, first, 1)
                np.add.at(change, first + length + size - 1, -1)
            keep = np.cumsum(change[:-1]) == 0
            rows.append((" ".join(w for w, stays in zip(words, keep, strict=True) if stays), len(words), int((~keep).sum())))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return _joined(texts, marks, "left").select("doc_id", cut("text", "firsts", "lengths").alias("left")).select(
        F.col("doc_id").alias(doc_id), "left.*")
