"""Landed measurement lines to typed readings.

Input rows are ``(path, line_no, line)``: one row per line of a landed text file whose
lines read ``area,type,value`` and whose base name carries the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.parsing import (
    split_fields,
    strict_int32,
    trimmed_int32,
    year_from_path,
)

OK = "ok"


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Classify every line and type the usable ones.

    ``status`` is ``no_year`` when the base name has no digits, ``field_count`` unless
    the line has exactly three comma-separated fields, ``bad_value`` unless the third
    field (surrounding ASCII white space removed) is a signed 32-bit integer, else
    ``ok``. ``area``, ``type`` and ``value`` are set only for ``ok`` lines; area and type
    are kept exactly as written. One row per input row. Columns other than ``line`` stay.
    """
    kept = [c for c in lines.columns if c != "line"]
    fields = split_fields(F.col("line"))
    parsed = lines.select(
        *kept,
        year_from_path(F.col("path")).alias("year"),
        fields.alias("_f"),
    ).select(
        *kept,
        "year",
        F.col("_f")[0].alias("_area"),
        F.col("_f")[1].alias("_type"),
        F.when(F.size("_f") == 3, trimmed_int32(F.col("_f")[2])).alias("_value"),
        F.size("_f").alias("_n"),
    )
    status = (
        F.when(F.col("year").isNull(), F.lit("no_year"))
        .when(F.col("_n") != 3, F.lit("field_count"))
        .when(F.col("_value").isNull(), F.lit("bad_value"))
        .otherwise(F.lit(OK))
    )
    usable = status == OK
    return parsed.select(
        *kept,
        "year",
        F.when(usable, F.col("_area")).alias("area"),
        F.when(usable, F.col("_type")).alias("type"),
        F.when(usable, F.col("_value")).alias("value"),
        status.alias("status"),
    )


def usable_readings(lines: DataFrame) -> DataFrame:
    """The ``ok`` lines of ``parse_reading_lines`` as ``(year, area, type, value)``."""
    return (
        parse_reading_lines(lines)
        .where(F.col("status") == OK)
        .select("year", "area", "type", "value")
    )


def parse_table_lines(lines: DataFrame) -> DataFrame:
    """Lines as a delimited table under the schema ``area, type, value`` plus ``year``.

    Files whose base name has no digit are skipped. Missing fields are null, extra
    fields ignored, and ``value`` is null unless the whole third field is a signed
    32-bit integer without white space. Every line of a kept file gives one row, so an
    empty line gives ``area = ''``.
    """
    fields = split_fields(F.col("line"))
    return (
        lines.select(year_from_path(F.col("path")).alias("year"), fields.alias("_f"))
        .where(F.col("year").isNotNull())
        .select(
            F.col("_f")[0].alias("area"),
            F.try_element_at("_f", F.lit(2)).alias("type"),
            strict_int32(F.try_element_at("_f", F.lit(3))).alias("value"),
            "year",
        )
    )


ON_ERROR = ("fail", "null", "drop")


def parse_readings(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed readings ``(year, area, type, value)`` with a policy for unusable lines:
    ``fail`` stops the job at the first unusable line, naming it; ``null`` keeps the row
    with null fields; ``drop`` leaves it out."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    parsed = parse_reading_lines(lines)
    if on_error == "drop":
        parsed = parsed.where(F.col("status") == OK)
    elif on_error == "fail":
        check = F.when(
            F.col("status") != OK,
            F.raise_error(F.concat(F.lit("unusable line "), F.col("path"), F.lit(":"),
                                   F.col("line_no").cast("string"), F.lit(" ("), F.col("status"), F.lit(")"))),
        )
        parsed = parsed.where(check.isNull())
    return parsed.select("year", "area", "type", "value")
