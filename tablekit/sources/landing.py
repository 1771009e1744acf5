"""Landed text files: inventory, pattern-based landing and the readings table.

Landed files arrive as line rows ``(path, line_no, line)``, as produced by
``read_text_lines`` from raw text files or kept in a lines table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.parsing import base_name
from tablekit.functions.patterns import glob_to_regex
from tablekit.operators.readings import parse_table_lines
from tablekit.sources.storage import write_once


def read_text_lines(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """Read raw text files as ``(path, line_no, line)``.

    Each file is read whole by one task so that line numbers are exact; use this for
    files of a size one task can hold. Blank lines are kept.
    """
    reader = spark.read
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    files = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    lines = files.select(
        _decoded(F.col("path")).alias("path"),
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
        F.size(F.split(F.col("value"), "\n", -1)).alias("_n"),
        F.col("value").endswith("\n").alias("_trailing"),
    )
    # A final newline ends the last line rather than starting an empty one.
    lines = lines.where(~(F.col("_trailing") & (F.col("pos") == F.col("_n") - 1)))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files under ``folder`` as ``(path, line)``, subfolders included.

    A file is read in as many parts as its size asks for, so one of any size will do. That
    leaves no line numbers. Lines end at a line feed, a carriage return or both.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder)
    return files.select(_decoded(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("line"))


def scan_placed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of ``scan_text_lines`` with their place: ``(path, part_start, place, line)``.

    ``part_start`` is the byte at which the part of the file begins that held the line, and
    ``place`` rises from line to line within it. ``number_lines`` makes line numbers of them.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder)
    return files.select(
        _decoded(F.col("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("part_start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def number_lines(wanted: DataFrame, placed: DataFrame) -> DataFrame:
    """``wanted`` with ``line_no``, counted from 1 in each file, in place of ``part_start`` and ``place``.

    ``placed`` holds the places of all lines. They should come from a written table, so that both
    see the same ones. Only the number of lines in each part is summed up, and only wanted lines are joined
    with it: no file has to be read in order, or by one task.
    """
    parts = placed.groupBy("path", "part_start").agg(F.count("place").alias("_n"), F.min("place").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("part_start").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return wanted.join(before, ["path", "part_start"]).withColumn(
        "line_no", F.col("_before") + F.col("place") - F.col("_first") + 1
    ).drop("part_start", "place", "_before", "_first")


def _decoded(path: Column) -> Column:
    """A file's path as it was named; a plus sign stands for itself in a path."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per file: path, base name, line count and size in bytes (UTF-8 plus one
    line end per line)."""
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
    ).select("path", base_name(F.col("path")).alias("name"), "lines", "bytes")


def matching_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines of files whose base name matches a glob, tagged with ``source`` = base name."""
    name = base_name(F.col("path"))
    return lines.where(name.rlike(glob_to_regex(pattern))).select(
        name.alias("source"), "path", "line_no", "line"
    )


def land_matching_files(lines: DataFrame, pattern: str, dest: str) -> DataFrame:
    """Land the lines of matching files at ``dest`` once; an existing ``dest`` is kept.

    Returns the rows at ``dest`` after the call.
    """
    write_once(matching_lines(lines, pattern), dest)
    return lines.sparkSession.read.parquet(dest)


def load_readings_table(lines: DataFrame, target: str) -> DataFrame:
    """Create the year-partitioned readings table at ``target`` if it is absent.

    Rows are the lines of files with a year in their name, under the schema
    ``area, type, value`` (nulls for missing or unparseable fields). An existing table
    is left untouched, and a failed run leaves no table behind. Returns the table.
    """
    rows = parse_table_lines(lines)
    write_once(rows.hint("rebalance", "year"), target, partition_by=["year"])
    return lines.sparkSession.read.schema(rows.schema).parquet(target).select("area", "type", "value", "year")
