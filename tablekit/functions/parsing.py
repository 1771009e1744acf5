"""Text parsing expressions: file names, delimited fields and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around a value field: space, tab, CR, LF, VT, FF.
ASCII_SPACE = "[ \\t\\r\\n\\x0B\\f]"


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def first_digit_run(text: Column) -> Column:
    """The first run of ASCII digits as an int; null when there is none (or it overflows)."""
    return F.regexp_extract(text, "([0-9]+)", 1).try_cast("int")


def year_from_path(path: Column) -> Column:
    """Year of a landed measurement file: the first digit run of its base name."""
    return first_digit_run(base_name(path))


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on every literal separator, keeping empty fields (no quoting, no trimming)."""
    return F.split(line, _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def strict_int32(text: Column) -> Column:
    """An optional sign and ASCII digits, nothing else, within signed 32-bit range; else null."""
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("int"))


def trimmed_int32(text: Column) -> Column:
    """Like ``strict_int32`` after removing surrounding ASCII white space."""
    return F.regexp_extract(text, f"^{ASCII_SPACE}*([+-]?[0-9]+){ASCII_SPACE}*\\z", 1).try_cast("int")
