"""Declared code tables: integer codes and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Employee gender codes.
GENDER = [(0, "unknown"), (1, "male"), (2, "female")]
# Ledger record types.
LEDGER_TYPE = [(0, "income"), (1, "expense")]


def code_table(spark: SparkSession, codes: list[tuple[int, str]]) -> DataFrame:
    """A code table ``(code, label)``. When a code is declared twice the later label
    wins, as in the declaration order; every label still appears in ``labels``."""
    last = {}
    for code, label in codes:
        last[code] = label
    return spark.createDataFrame(list(last.items()), "code int, label string")


def label_table(spark: SparkSession, codes: list[tuple[int, str]]) -> DataFrame:
    """The reverse map ``(label, code)``: every declared label maps back to its code."""
    return spark.createDataFrame([(label, code) for code, label in codes], "label string, code int")


def decode(df: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Add ``label`` (null for undeclared codes) and ``known``.

    Code tables are declared in code, so their size is bounded by the declaration and
    they are broadcast.
    """
    t = F.broadcast(table.select(F.col("code").alias("_code"), "label"))
    out = df.join(t, df[column] == t["_code"], "left").drop("_code")
    return out.withColumn("known", F.col("label").isNotNull())


def encode(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map a label column back to its code as ``code`` (null for unknown labels)."""
    t = F.broadcast(labels.select(F.col("label").alias("_label"), "code"))
    return df.join(t, df[column] == t["_label"], "left").drop("_label")
