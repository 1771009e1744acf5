"""Row-to-previous-row steps over long ordered sequences, without one task per key.

A window partitioned only by a key puts every row of that key in one task, so a key
holding a third of the data would hold up the whole job. Here each key's sequence is
cut into chunks (for example by day); the step inside a chunk is a window over
``(key, chunk)``, and the row that opens a chunk is linked to the last row of the
key's previous non-empty chunk through a small per-chunk summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, chunk: Column, order: Sequence[str],
                  carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row of the
    same key in ``order``. ``chunk`` must not decrease along ``order`` (for example the
    day of the first order column)."""
    data = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(key, "_chunk").orderBy(*order)
    local = data.select(
        "*",
        F.row_number().over(inner).alias("_pos"),
        *[F.lag(c).over(inner).alias(f"_lag_{c}") for c in carry],
    )
    last = data.groupBy(key, "_chunk").agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    )
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    linked = last.select(key, "_chunk", F.lag("_last").over(by_chunk).alias("_before"))
    joined = local.join(linked, [key, "_chunk"], "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_pos") == 1, F.col("_before")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )
    return out


def last_flagged(df: DataFrame, key: str, chunk: Column, order: str, flag: Column,
                 value: str, alias: str) -> DataFrame:
    """Add ``alias``: ``value`` of the latest row at or before each row (same key) whose
    ``flag`` holds; null when there is none."""
    data = df.withColumn("_chunk", chunk).withColumn("_flag", flag)
    inner = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = data.withColumn(
        "_local", F.last(F.when(F.col("_flag"), F.col(value)), ignorenulls=True).over(inner)
    )
    per_chunk = data.where(F.col("_flag")).groupBy(key, "_chunk").agg(
        F.max_by(value, order).alias("_chunk_last")
    )
    # Every chunk, flagged rows or not, takes the last flagged value of earlier chunks.
    chunks = data.select(key, "_chunk").distinct()
    all_chunks = chunks.join(per_chunk, [key, "_chunk"], "left")
    every = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = all_chunks.select(
        key, "_chunk", F.last("_chunk_last", ignorenulls=True).over(every).alias("_carry")
    )
    joined = local.join(carry, [key, "_chunk"], "left")
    return joined.select(*df.columns, F.coalesce("_local", "_carry").alias(alias))
