"""Relational record changes as functions from one table snapshot to the next:
validation, orphan checks, deletes, inserts with fresh keys, copies, bulk edits and
imports. Nothing is changed in place; callers write the results as new snapshots."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSpec:
    """What a table declares: its key, column order, defaults for new rows, and columns
    set to the save time on every save."""

    key: str
    columns: tuple[str, ...]
    defaults: dict = field(default_factory=dict)
    # column -> Spark datetime pattern, or None for the timestamp itself
    auto_now: dict = field(default_factory=dict)


# Employee records: gender 0 (unknown) by default, enabled by default; the save time
# and both timestamps are set on every save.
EMPLOYEE = TableSpec(
    key="id",
    columns=("id", "name", "gender", "id_card", "phone", "birthday", "department_id",
             "title_id", "enable", "time", "create_time", "update_time"),
    defaults={"gender": 0, "id_card": None, "title_id": None, "enable": True},
    auto_now={"time": "HH:mm:ss.SSSSSS", "create_time": None, "update_time": None},
)

# Ledger records: create_date is set on every save.
LEDGER = TableSpec(
    key="id",
    columns=("id", "name", "money", "type", "create_date"),
    auto_now={"create_date": None},
)

# Declared field rules of employee records: (column, rule, failing condition).
UNICODE_BLANK = "(?U)^\\s*\\z"


def employee_rules() -> list[tuple[str, str, Column]]:
    c = F.col
    return [
        ("name", "required", c("name").isNull() | c("name").rlike(UNICODE_BLANK)),
        ("name", "max_length", F.char_length("name") > 128),
        ("id_card", "max_length", F.char_length("id_card") > 18),
        ("phone", "required", c("phone").isNull() | (c("phone") == "")),
        ("phone", "max_length", F.char_length("phone") > 11),
        ("gender", "choices", ~F.coalesce(c("gender").isin(0, 1, 2), F.lit(False))),
        ("birthday", "required", c("birthday").isNull()),
        ("department_id", "required", c("department_id").isNull()),
        ("title_id", "required", c("title_id").isNull()),
    ]


def monthly_balance(ledger: DataFrame) -> DataFrame:
    """Income, expense, net result and running balance of each month with records.

    Sums are exact decimals. Records of an unknown type are counted but enter no sum. The
    running sum goes over one row per month, so it stays small however long the ledger is.
    """
    def total(kind: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("money"))), F.lit(0)).cast("decimal(19,2)")

    known = F.coalesce(F.col("type").isin(0, 1), F.lit(False))
    months = ledger.groupBy(F.trunc("create_date", "month").alias("month")).agg(
        total(0).alias("income"), total(1).alias("expense"),
        F.count(F.lit(1)).alias("records"), F.count_if(~known).alias("unknown_type"),
    ).withColumn("net", (F.col("income") - F.col("expense")).cast("decimal(19,2)"))
    balance = F.sum("net").over(Window.orderBy("month")).cast("decimal(19,2)")
    return months.select(
        "month", "income", "expense", "net", balance.alias("balance"), "records", "unknown_type")


def validate_rows(df: DataFrame, rules: list[tuple[str, str, Column]], key: str = "id",
                  unique: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row ``(key, column, rule)`` per distinct violation.

    Row rules are evaluated in one pass; each uniqueness rule is a grouped count, so a
    duplicated value is found without comparing rows pairwise.
    """
    found = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule")))
        for col, rule, cond in rules
    ]))
    per_row = df.select(F.col(key).alias(key), F.inline(found))
    out = per_row
    for col in unique:
        dups = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        out = out.unionByName(
            dups.select(F.col(col).alias(key), F.lit(col).alias("column"), F.lit("unique").alias("rule"))
        )
    return out.distinct()


def find_orphans(child: DataFrame, parents: dict[str, DataFrame], key: str = "id",
                 parent_key: str = "id") -> DataFrame:
    """``(key, column, value)`` for each non-null foreign key that names no parent row."""
    parts = []
    for fk, parent in parents.items():
        ids = parent.select(F.col(parent_key).alias("_pk"))
        dangling = child.where(F.col(fk).isNotNull()).join(ids, F.col(fk) == F.col("_pk"), "left_anti")
        parts.append(dangling.select(
            F.col(key).alias(key), F.lit(fk).alias("column"), F.col(fk).cast("long").alias("value")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delete_set_null(parent: DataFrame, child: DataFrame, fk: str, keys: list,
                    key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Delete the selected parents; their children survive with the key cleared."""
    selected = F.col(key).isin(list(keys))
    new_parent = parent.where(~F.coalesce(selected, F.lit(False)))
    clear = F.coalesce(F.col(fk).isin(list(keys)), F.lit(False))
    new_child = child.withColumn(fk, F.when(clear, F.lit(None)).otherwise(F.col(fk)))
    return new_parent, new_child.select(*child.columns)


def _now_columns(spec: TableSpec, now: dt.datetime) -> dict[str, Column]:
    ts = F.lit(now)
    return {
        col: (ts if pattern is None else F.date_format(ts, pattern))
        for col, pattern in spec.auto_now.items()
    }


def fresh_keys(rows: DataFrame, floor: int, key: str = "id") -> DataFrame:
    """Give every row a new key, unique and above ``floor``.

    ``monotonically_increasing_id`` numbers rows per partition without a shuffle or a
    single-task window; the keys are unique but not dense. Callers write the result
    once, so the keys are fixed from then on.
    """
    return rows.withColumn(key, F.lit(floor + 1).cast("long") + F.monotonically_increasing_id())


def highest_key(frames: list[DataFrame], key: str = "id") -> int:
    """The greatest key over several tables (0 when all are empty): one scalar aggregate."""
    best = 0
    for df in frames:
        value = df.agg(F.max(F.col(key).cast("long"))).first()[0]
        if value is not None:
            best = max(best, int(value))
    return best


def new_records(rows: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """Complete partial rows with the declared defaults and save-time columns, in the
    table's column order (the key column is left as given)."""
    present = set(rows.columns)
    autos = _now_columns(spec, now)
    cols = []
    for col in spec.columns:
        if col in autos:
            cols.append(autos[col].alias(col))
        elif col in present:
            cols.append(F.col(col))
        else:
            cols.append(F.lit(spec.defaults.get(col)).alias(col))
    extra = [c for c in rows.columns if c not in spec.columns]
    return rows.select(*cols, *extra)


def append_rows(target: DataFrame, rows: DataFrame, spec: TableSpec, now: dt.datetime,
                reserved: list[DataFrame] = ()) -> DataFrame:
    """New records with fresh keys above every key of ``target`` and ``reserved``,
    declared defaults and save times. Returns the new rows only (with any extra columns
    of ``rows``); the caller appends them to the table."""
    floor = highest_key([target, *reserved], spec.key)
    completed = new_records(rows, spec, now)
    keyed = fresh_keys(completed, floor, spec.key)
    schema = dict(target.dtypes)
    return keyed.select(
        *[F.col(c).cast(schema[c]).alias(c) if c in schema else F.col(c) for c in keyed.columns]
    )


# Columns a copy keeps; the rest revert to defaults.
EMPLOYEE_COPY_COLUMNS = ("name", "id_card", "phone", "birthday", "department_id")


def copy_rows(df: DataFrame, selection: Column, columns, spec: TableSpec, now: dt.datetime,
              source_as: str = "copied_from") -> DataFrame:
    """Copies of the selected rows as new records: ``columns`` are copied, the rest take
    their defaults, and ``source_as`` holds the original key."""
    picked = df.where(selection).select(F.col(spec.key).alias(source_as), *columns)
    return append_rows(df, picked, spec, now)


def bulk_update(df: DataFrame, selection: Column, edits: dict[str, Column], spec: TableSpec,
                now: dt.datetime) -> DataFrame:
    """Apply one edit to the selected rows and refresh their save-time columns. A null
    can be assigned. Other rows keep every value."""
    chosen = F.coalesce(selection, F.lit(False))
    assigned = {**edits, **_now_columns(spec, now)}
    schema = dict(df.dtypes)
    flagged = df.withColumn("_chosen", chosen)
    return flagged.select(*[
        (F.when(F.col("_chosen"), assigned[c].cast(schema[c])).otherwise(F.col(c)).alias(c)
         if c in assigned else F.col(c))
        for c in df.columns
    ])


def apply_edits(df: DataFrame, edits: DataFrame, columns, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """Per-row edits: ``edits`` holds the key and new values of ``columns`` for some rows
    (a null is a value to assign). Edited rows take the new values and fresh save-time
    columns; keys absent from the table are ignored; other rows keep every value."""
    key = spec.key
    new = edits.select(F.col(key).alias("_ek"), *[F.col(c).alias(f"_new_{c}") for c in columns],
                       F.lit(True).alias("_edited"))
    joined = df.join(new, df[key] == new["_ek"], "left")
    hit = F.coalesce(F.col("_edited"), F.lit(False))
    autos = _now_columns(spec, now)
    schema = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in columns:
            out.append(F.when(hit, F.col(f"_new_{c}").cast(schema[c])).otherwise(F.col(c)).alias(c))
        elif c in autos:
            out.append(F.when(hit, autos[c].cast(schema[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
