"""Headerless delimited text read against a declared schema, and landed files whose
names carry the year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.parsing import split_fields, strict_int32, year_from_path
from tablekit.sources.landing import read_text_lines

# A quote character that never occurs in the data turns quoting off.
NO_QUOTE = "\u0000"


def scan_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read headerless delimited lines under ``schema``. There is no quoting; a field that
    does not parse as its column's type becomes null, and missing fields are null.
    Note that the CSV reader skips blank lines; use ``read_text_lines`` to keep them."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", NO_QUOTE)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def delimited_fields(lines: DataFrame, schema: list[tuple[str, str]], sep: str = ",") -> DataFrame:
    """The fields of column ``line`` by position, under ``schema``: ``[(name, "string" or "int"), ...]``.

    There is no quoting and no header. A line never goes: missing fields and text that isn't wholly a
    32-bit integer are null, an empty field of text is ``''``, and further fields are ignored.
    """
    parts = split_fields(F.col("line"), sep)
    convert = {"string": lambda field: field, "int": strict_int32}
    return lines.select(*[convert[kind](F.get(parts, F.lit(i))).alias(name) for i, (name, kind) in enumerate(schema)])


def scan_files_with_year(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """One row per line of each landed file, tagged with ``year``: the first digit run of
    the file's base name (null when it has none)."""
    lines = read_text_lines(spark, path, path_glob)
    return lines.withColumn("year", year_from_path(F.col("path")))


def file_listing(spark: SparkSession, paths: list[str], path_glob: str | None = None) -> DataFrame:
    """Files under ``paths`` as ``(path, name, length, modificationTime)``; directories
    are not listed. File contents are not read."""
    reader = spark.read.format("binaryFile")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    files = reader.option("recursiveFileLookup", "true").load(paths)
    return files.select(
        F.url_decode(F.col("path")).alias("path"),
        F.substring_index(F.url_decode(F.col("path")), "/", -1).alias("name"),
        "length",
        "modificationTime",
    )
