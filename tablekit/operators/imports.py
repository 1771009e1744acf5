"""Uploaded import files for the ledger: dry-run preview and set-based application.

An import row is text ``(batch_id, row_no, id, name, money, type, create_date)``.
Whether a row is an error depends only on its own batch, so every batch is checked in
one pass. Applying accepted batches in batch order is then a last-writer-wins merge per
id, computed as one join instead of a loop over batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.parsing import ASCII_SPACE
from tablekit.operators.records import LEDGER, fresh_keys, highest_key

# Error names, in the order a row's errors are listed.
ERROR_ORDER = ("id", "money", "type", "name", "duplicate_id")
# Fields compared to the stored record to list what an update changes, in order.
CHANGE_ORDER = ("name", "money", "type")

MONEY_TEXT = "^[+-]?[0-9]{1,7}(\\.[0-9]{1,2})?\\z"
INT_TEXT = "^[+-]?[0-9]+\\z"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^{ASCII_SPACE}+|{ASCII_SPACE}+\\z", "")


def checked_rows(imports: DataFrame) -> DataFrame:
    """Import rows with parsed values and their list of ``errors`` (batch-local rules)."""
    id_text, money_text, type_text = (_strip(F.col(c)) for c in ("id", "money", "type"))
    parsed = imports.select(
        "batch_id", "row_no", "name",
        id_text.alias("_id_text"),
        F.when(id_text.rlike(INT_TEXT), id_text.try_cast("long")).alias("_id"),
        F.when(money_text.rlike(MONEY_TEXT), money_text.try_cast("decimal(9,2)")).alias("_money"),
        F.when(type_text.isin("0", "1"), type_text.cast("int")).alias("_type"),
    )
    id_blank = F.col("_id_text").isNull() | (F.col("_id_text") == "")
    id_bad = ~id_blank & F.col("_id").isNull()
    name_bad = (
        F.col("name").isNull()
        | ~F.col("name").rlike("[^ ]")
        | (F.char_length("name") > 128)
    )
    # Rows without an id repeat nothing; each is a group of its own, so they never gather in one task.
    same_id = Window.partitionBy("batch_id", "_id", F.when(F.col("_id").isNull(), F.col("row_no")))
    dup = F.col("_id").isNotNull() & (F.count(F.lit(1)).over(same_id) > 1)
    failures = {
        "id": id_bad,
        "money": F.col("_money").isNull(),
        "type": F.col("_type").isNull(),
        "name": name_bad,
        "duplicate_id": dup,
    }
    errors = F.array_compact(F.array(*[F.when(failures[e], F.lit(e)) for e in ERROR_ORDER]))
    return parsed.withColumn("errors", errors).withColumn("_blank", id_blank)


def import_preview(ledger: DataFrame, imports: DataFrame) -> DataFrame:
    """Label every import row ``new``, ``update`` or ``error`` against the ledger as given,
    with the fields an update changes and the rules an error breaks. Changes nothing."""
    rows = checked_rows(imports)
    stored = ledger.select(
        F.col("id").alias("_sid"), F.col("name").alias("_sname"),
        F.col("money").alias("_smoney"), F.col("type").alias("_stype"),
    )
    joined = rows.join(stored, rows["_id"] == stored["_sid"], "left")
    is_error = F.size("errors") > 0
    is_new = F.col("_blank") | F.col("_sid").isNull()
    action = F.when(is_error, "error").when(is_new, "new").otherwise("update")
    diffs = {
        "name": ~F.col("name").eqNullSafe(F.col("_sname")),
        "money": ~F.col("_money").eqNullSafe(F.col("_smoney")),
        "type": ~F.col("_type").eqNullSafe(F.col("_stype")),
    }
    changed = F.when(
        action == "update",
        F.array_compact(F.array(*[F.when(diffs[c], F.lit(c)) for c in CHANGE_ORDER])),
    ).otherwise(F.array().cast("array<string>"))
    return joined.select(
        "batch_id", "row_no", F.col("_id").alias("id"), action.alias("action"),
        changed.alias("changed"), "errors",
    )


def rejected_batches(imports: DataFrame) -> DataFrame:
    """Rejection report: ``(batch_id, row_no, errors)`` of each bad row."""
    return checked_rows(imports).where(F.size("errors") > 0).select("batch_id", "row_no", "errors")


def _accepted(imports: DataFrame) -> DataFrame:
    """The rows of all batches without a bad row."""
    rows = checked_rows(imports)
    bad = rows.where(F.size("errors") > 0).select("batch_id").distinct()
    return rows.join(bad, "batch_id", "left_anti")


def clashing_ids(ledger: DataFrame, imports: DataFrame) -> DataFrame:
    """New ids for records whose issued id an accepted import row names: ``(old_id, new_id)``.

    ``ledger`` has the column ``issued``, which is true where the id was given out by an earlier
    import. Such a record isn't the one that the file means, so it makes way. The new ids lie above
    every id in the ledger and in the imports. Write the result once before using it.
    """
    named = _accepted(imports).where(F.col("_id").isNotNull()).select(F.col("_id").alias("old_id")).distinct()
    moved = ledger.where("issued").select(F.col("id").alias("old_id")).join(named, "old_id", "left_semi")
    return fresh_keys(moved, highest_key([ledger, named.withColumnRenamed("old_id", "id")]), "new_id")


def renumber(ledger: DataFrame, moves: DataFrame) -> DataFrame:
    """The ledger with the ids of :func:`clashing_ids` replaced."""
    moved = ledger.join(moves, ledger["id"] == moves["old_id"], "left")
    return moved.withColumn("id", F.coalesce("new_id", "id")).select(*ledger.columns)


def import_upsert(ledger: DataFrame, imports: DataFrame, now: dt.datetime) -> DataFrame:
    """The ledger after applying every batch in ascending batch order, whole batches with
    any bad row being skipped.

    Each accepted row upserts by id with ``create_date = now``; for an id written by
    several batches the last batch wins. Rows with an empty id are inserted under fresh
    ids above every id in the ledger and in the imports. If ``ledger`` has the column ``issued``,
    so has the result, and it is true for these.
    """
    values = _accepted(imports).select(
        "batch_id", "row_no", F.col("_id").alias("id"), "name",
        F.col("_money").alias("money"), F.col("_type").alias("type"), "_blank",
    )
    keyed = values.where(~F.col("_blank"))
    latest = keyed.groupBy("id").agg(
        F.max_by(F.struct("name", "money", "type"), F.struct("batch_id", "row_no")).alias("_v")
    ).select("id", "_v.*")
    untouched = ledger.join(latest.select("id"), "id", "left_anti")
    saved = ["name", "money", "type", F.lit(now).alias("create_date")]
    upserted = latest.select("id", *saved, F.lit(False).alias("issued"))
    blanks = values.where(F.col("_blank")).select(*saved, F.lit(True).alias("issued"))
    inserted = fresh_keys(blanks, highest_key([ledger, keyed]))
    cols = [*LEDGER.columns, *(["issued"] if "issued" in ledger.columns else [])]
    return untouched.select(*cols).unionByName(upserted.select(*cols)).unionByName(inserted.select(*cols))
