"""Exports that read back to the same records: CSV with a header and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.sources.storage import write_once

# ISO 8601 instants in UTC with microseconds.
ISO_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_TS,
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` once as CSV: header line, fields quoted only when they hold the
    separator, a quote or a line break, quotes doubled, white space kept."""
    return write_once(df, path, fmt="csv", options=CSV_OPTIONS)


def export_json(df: DataFrame, path: str) -> bool:
    """Write ``df`` once as JSON lines, nulls kept as explicit nulls."""
    return write_once(df, path, fmt="json",
                      options={"timestampFormat": ISO_TS, "ignoreNullFields": "false"})


# On read, an unquoted empty field is a null and a quoted one ("") an empty string. The
# CSV parser reports an unquoted empty field as its null marker, so the marker is set
# to a character the writer never emits on its own.
READ_NULL_MARKER = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export back under its schema (multi-line fields allowed)."""
    return (
        spark.read.schema(schema)
        .options(**{**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "",
                    "nullValue": READ_NULL_MARKER})
        .csv(path)
    )


def read_json_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", ISO_TS).json(path)


def export_xml(df: DataFrame, path: str, row_tag: str = "row", root_tag: str = "rows") -> bool:
    """Write ``df`` once as XML, one ``row_tag`` element per record."""
    return write_once(df, path, fmt="xml",
                      options={"rowTag": row_tag, "rootTag": root_tag, "timestampFormat": ISO_TS})


def read_xml_export(spark: SparkSession, path: str, schema: str, row_tag: str = "row") -> DataFrame:
    return spark.read.schema(schema).option("rowTag", row_tag).option("timestampFormat", ISO_TS).xml(path)


def export_table(df: DataFrame, path: str, fmt: str = "csv") -> bool:
    """Export records as ``csv`` (with a header), ``json`` (lines) or ``xml``."""
    writers = {"csv": export_csv, "json": export_json, "xml": export_xml}
    return writers[fmt](df, path)
