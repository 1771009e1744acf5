"""Parameterised SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, sql: str, params: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with named parameters bound as typed values (``:name``), never spliced
    into the text. ``{name}`` in the text refers to a DataFrame passed as a keyword.
    Result columns carry bare column names."""
    return spark.sql(sql, args=params or {}, **tables)
