"""Cut a table into shards along a Hilbert curve over several metadata columns.

Rows that are close in all of the columns get close places on the curve, so each shard spans a
narrow range of every column and readers can skip most files by their minima and maxima.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablekit.llm.text import stage

#: Each column is quantised to 2**BITS steps.
BITS = 10


def hilbert_index(axes: list[np.ndarray], bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with ``bits``-bit integer coordinates.

    Follows Skilling, "Programming the Hilbert curve" (2004), for all points at once.
    """
    x = [np.asarray(a, dtype=np.int64).copy() for a in axes]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i, axis in enumerate(x):
            flip = (axis & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            if i:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            out = (out << 1) | (((axis ^ turn) >> level) & 1)
    return out


def with_position(df: DataFrame, order: list[Column], name: str) -> tuple[DataFrame, int]:
    """``df`` sorted by ``order`` with ``position`` from 0 without gaps, and its row count.

    The rows are sorted over all tasks and written once. Their positions then follow from the
    row counts of the written ranges, so no task sees more than its own range.
    """
    numbered = stage(df.sort(*order).withColumn("_tk_row", F.monotonically_increasing_id()), name)
    part, row = F.shiftright("_tk_row", 33), F.col("_tk_row").bitwiseAND((1 << 33) - 1)
    counts = numbered.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts, total = [], 0
    for r in counts:
        starts.append((r["part"], total))
        total += r["count"]
    offsets = df.sparkSession.createDataFrame(starts, "_tk_part long, _tk_start long")
    placed = numbered.withColumn("_tk_part", part).join(F.broadcast(offsets), "_tk_part")
    return placed.withColumn("position", F.col("_tk_start") + row).drop("_tk_part", "_tk_start", "_tk_row"), total


def with_step(df: DataFrame, column: str, step: str) -> DataFrame:
    """Add ``step``: the rank of the column's value among its distinct values, as BITS bits.

    Ranks keep the order of the values, which file minima and maxima need. Null comes first.
    """
    ranked, total = with_position(df.select(column).distinct(), [F.col(column)], f"rank-{column}")
    codes = ranked.select(
        F.col(column).alias("_tk_value"),
        F.expr(f"position * {1 << BITS} div {max(total, 1)}").alias(step),
    )
    return df.join(codes, F.col(column).eqNullSafe(F.col("_tk_value"))).drop("_tk_value")


@F.pandas_udf(LongType())
def _curve(points: pd.DataFrame) -> pd.Series:
    return pd.Series(hilbert_index([points[c].to_numpy() for c in points.columns], BITS))


def shard_documents(docs: DataFrame, shards: int = 24, dimensions: tuple[str, ...] = ("source", "lang"),
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and the
    curve position ``curve``.

    The dimensions are the given columns and the id, as the order of arrival. Shards are runs
    of the curve with row counts at most one apart. ``slot`` counts a shard's rows from 0. Equal
    texts take the metadata of their first member, so they lie in one run. ``size`` is the
    text's UTF-8 bytes, none for null, plus 8 for the id. Null metadata come first on each
    axis. Repeated rows each get their own slot. An empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stage(docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_key"),
        *[F.col(c).alias(f"dim_{i}") for i, c in enumerate(dimensions)],
    ), "shard-rows")
    names = [f"dim_{i}" for i in range(len(dimensions))]
    groups = rows.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", *names)).alias("first")
    ).select("text_key", "first_id", *[F.col(f"first.{n}").alias(n) for n in names])
    for i, name in enumerate([*names, "first_id"]):
        groups = with_step(groups, name, f"step_{i}")
    curve = _curve(F.struct(*[F.col(f"step_{i}") for i in range(len(names) + 1)]))
    placed = rows.drop(*names).join(groups.select("text_key", curve.alias("curve")), "text_key")
    ordered, total = with_position(placed, [F.col(c) for c in ("curve", "text_key", "doc_id")], "shard-order")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("position") - start).alias("slot"), "curve",
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write ``docs`` to a new folder ``path`` with one subfolder per shard, rows in slot order."""
    where = placed.select(F.col("doc_id").alias("_tk_id"), "shard", "slot")
    rows = docs.drop("shard", "slot").join(where, F.col(doc_id) == F.col("_tk_id")).drop("_tk_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)
