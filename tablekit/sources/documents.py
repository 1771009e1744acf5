"""JSON documents in text columns, read under a declared schema.

Payloads are parsed once into a VARIANT value. A field is taken only when its JSON type
fits the declared type (a string for a string column, an integer for an integer
column); an absent field, JSON null or another type gives null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KINDS = {
    "string": ("STRING",),
    "bigint": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "int": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "double": ("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL"),
    "boolean": ("BOOLEAN",),
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _typed(doc: Column, path: str, dtype: str) -> Column:
    """The value at ``path`` when its JSON type fits ``dtype``, else null."""
    kind = F.regexp_extract(F.schema_of_variant(F.try_variant_get(doc, path, "variant")), "^([A-Z]+)", 1)
    return F.when(kind.isin(*_KINDS[dtype]), F.try_variant_get(doc, path, dtype))


def decode_document(text: Column, schema: list[tuple[str, str]]) -> Column:
    """A struct of ``valid`` and the fields of ``schema``, ``[(field, type), ...]``.

    ``valid`` is true when the text is one JSON object; otherwise all fields are null. The parser
    stops after the first value and ignores what follows. So a text counts as one whole value only if
    it parses both as the one element of an array and as the one field of an object. A text that
    doesn't start like an object isn't parsed at all.
    """
    field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))

    def read(element: Column) -> Column:
        valid = F.coalesce(
            F.schema_of_variant(F.try_variant_get(element, "$[0]", "variant")).startswith("OBJECT")
            & F.try_variant_get(element, "$[1]", "variant").isNull() & F.schema_of_variant(field).isNotNull(),
            F.lit(False))
        return _once(valid, lambda ok: F.struct(
            ok.alias("valid"), *[F.when(ok, _typed(element, f"$[0]['{n}']", t)).alias(n) for n, t in schema]))

    starts = F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    nothing = F.struct(F.lit(False).alias("valid"), *[F.lit(None).cast(t).alias(n) for n, t in schema])
    return F.when(starts, _once(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), read)).otherwise(nothing)


def scan_documents(df: DataFrame, column: str, schema: list[tuple[str, str]],
                   keep: list[str], keep_invalid: bool = False) -> DataFrame:
    """Decode ``column`` under ``schema`` (``[(field, type), ...]``), after the columns ``keep``.

    Rows whose text is not a JSON object are dropped, or kept with null fields and
    ``valid = false`` when ``keep_invalid``.
    """
    # Exploding an array of one keeps the optimizer from repeating the decoding for each use of it.
    rows = df.select(*keep, F.explode(F.array(decode_document(F.col(column), schema))).alias("_doc"))
    fields = [F.col("_doc")[n].alias(n) for n, _ in schema]
    if keep_invalid:
        return rows.select(*keep, *fields, F.col("_doc.valid").alias("valid"))
    return rows.where("_doc.valid").select(*keep, *fields)


def read_json_documents(spark, path: str, schema: str | None = None) -> DataFrame:
    """Read a JSON-lines export of a document collection. With a schema, absent fields
    are null; without one the schema is inferred from the data."""
    reader = spark.read.option("mode", "PERMISSIVE").option("allowSingleQuotes", "false")
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)
