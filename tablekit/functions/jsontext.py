"""JSON text written the way the messaging client writes it: ', ' between items,
': ' after keys, and every character outside printable ASCII escaped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escapes for control characters, by UTF-16 code unit (hex).
SHORT_ESCAPES = {"0008": "\\b", "0009": "\\t", "000a": "\\n", "000c": "\\f", "000d": "\\r",
                 "0022": '\\"', "005c": "\\\\"}


def ascii_json_string(text: Column) -> Column:
    """A JSON string literal of ``text``, quotes included, with non-ASCII characters as
    ``\\uXXXX`` (surrogate pairs above the basic plane), quotes and backslashes escaped.

    The text is encoded as UTF-16 code units, so each unit is escaped on its own and
    characters above the basic plane come out as their surrogate pair. Texts of plain printable
    ASCII stay as they are.
    """
    units = F.regexp_extract_all(F.lower(F.hex(F.encode(text, "UTF-16BE"))), F.lit("([0-9a-f]{4})"), 1)

    def one(u):
        code = F.conv(u, 16, 10).cast("int")
        out = F.when(u == F.lit("0022"), F.lit(SHORT_ESCAPES["0022"]))
        for unit, esc in SHORT_ESCAPES.items():
            if unit != "0022":
                out = out.when(u == F.lit(unit), F.lit(esc))
        return out.when((code >= 0x20) & (code <= 0x7E), F.chr(code)).otherwise(F.concat(F.lit("\\u"), u))

    plain = text.rlike(r"^[ !#-\[\]-~]*\z")
    return F.concat(F.lit('"'), F.when(plain, text).otherwise(F.array_join(F.transform(units, one), "")), F.lit('"'))


def single_key_object(key: str, text: Column) -> Column:
    """``{"<key>": <text as a JSON string>}``."""
    return F.concat(F.lit('{"' + key + '": '), ascii_json_string(text), F.lit("}"))
