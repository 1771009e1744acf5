"""Version history of records, from a change log with one row per saved version
``(revision_id, id, ts, user_name, comment, deleted, <record fields>)``.

Versions of a record are ordered by ``ts`` then ``revision_id``. Windows partition by
record id, so work per task is bounded by one record's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Record fields stored on each employee version, in display order.
EMPLOYEE_FIELDS = ("name", "gender", "phone", "birthday", "department_id", "title_id", "enable")


def _versions(changes: DataFrame, key: str = "id") -> Window:
    return Window.partitionBy(key).orderBy("ts", "revision_id")


def revision_history(changes: DataFrame, key: str = "id") -> DataFrame:
    """Every distinct version with its place, the version count, its validity interval
    and whether it is the current state."""
    distinct = changes.distinct()
    w = _versions(distinct, key)
    numbered = distinct.select(
        "*",
        F.row_number().over(w).alias("version"),
        F.count(F.lit(1)).over(Window.partitionBy(key)).alias("versions"),
        F.lead("ts").over(w).alias("valid_to"),
    )
    is_last = F.col("version") == F.col("versions")
    return numbered.select(
        key, "revision_id", F.col("version").cast("int"), F.col("versions").cast("int"),
        "ts", "valid_to", "user_name", "comment", "deleted",
        (is_last & ~F.col("deleted")).alias("is_current"),
    )


def _as_text(c, dtype: str):
    if dtype == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def revision_diff(changes: DataFrame, fields=EMPLOYEE_FIELDS, key: str = "id") -> DataFrame:
    """For each version after the first, one row per field whose value differs from the
    previous version (null equals only null), with both values as text."""
    distinct = changes.distinct()
    w = _versions(distinct, key)
    types = dict(distinct.dtypes)
    prev = distinct.select(
        key, "revision_id", F.row_number().over(w).alias("version"),
        *[F.col(f) for f in fields],
        *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields],
    ).where(F.col("version") > 1)
    per_field = F.array(*[
        F.when(
            ~F.col(f).eqNullSafe(F.col(f"_prev_{f}")),
            F.struct(
                F.lit(f).alias("field"),
                _as_text(F.col(f"_prev_{f}"), types[f]).alias("old_value"),
                _as_text(F.col(f), types[f]).alias("new_value"),
            ),
        )
        for f in fields
    ])
    return prev.select(
        key, "revision_id", F.col("version").cast("int").alias("version"),
        F.inline(F.array_compact(per_field)),
    )


def _latest(changes: DataFrame, key: str = "id") -> DataFrame:
    """The latest version of each record: one aggregation, no sort of whole histories."""
    cols = [c for c in changes.columns if c != key]
    return changes.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct("ts", "revision_id")).alias("_v")
    ).select(key, "_v.*")


def compare_versions(changes: DataFrame, selection: DataFrame, fields=EMPLOYEE_FIELDS,
                     key: str = "id") -> DataFrame:
    """Two versions of a record side by side, one row per field, equal fields included.

    ``selection`` names them as ``(key, version_a, version_b)`` with the numbers of
    ``revision_history``, in any order. Values are text; null equals only null.
    """
    distinct = changes.distinct()
    types = dict(distinct.dtypes)
    versions = distinct.select(
        key, F.row_number().over(_versions(distinct, key)).alias("version"),
        F.struct(*[_as_text(F.col(f), types[f]).alias(f) for f in fields]).alias("_v"),
    )
    picked = versions.join(selection.distinct(), key).where(F.col("version").isin(F.col("version_a"), F.col("version_b")))
    sides = picked.groupBy(key, "version_a", "version_b").agg(*[
        F.max(F.when(F.col("version") == F.col(f"version_{side}"), F.col("_v"))).alias(side) for side in "ab"
    ])
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("a")[f].alias("value_a"), F.col("b")[f].alias("value_b"))
        for f in fields
    ])
    return sides.where("a is not null and b is not null").select(key, "version_a", "version_b", F.inline(rows)).withColumn(
        "changed", ~F.col("value_a").eqNullSafe(F.col("value_b")))


def audit_history(changes: DataFrame, current: DataFrame, fields=EMPLOYEE_FIELDS, key: str = "id") -> DataFrame:
    """Records that disagree with their latest version: ``(key, status, fields, revision_id)``.

    ``unversioned`` records have no history, ``missing`` ones are gone without a deletion,
    ``undeleted`` ones exist after it, and ``changed`` ones differ in the listed ``fields``.
    """
    latest = _latest(changes, key).select(
        key, F.struct("revision_id", "deleted", *fields).alias("_last"))
    both = current.select(key, F.struct(*fields).alias("_now")).join(latest, key, "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col("_now")[f].eqNullSafe(F.col("_last")[f]), F.lit(f)) for f in fields
    ]))
    exists, deleted = F.col("_now").isNotNull(), F.col("_last.deleted")
    status = (
        F.when(F.col("_last").isNull(), "unversioned")
        .when(~exists & ~deleted, "missing")
        .when(exists & deleted, "undeleted")
        .when(exists & (F.size(differing) > 0), "changed")
    )
    listed = F.when(status == "changed", differing).otherwise(F.array().cast("array<string>"))
    return both.select(
        key, status.alias("status"), listed.alias("fields"), F.col("_last.revision_id").alias("revision_id")
    ).where("status is not null")


def revert_as_of(changes: DataFrame, as_of: dt.datetime, fields=EMPLOYEE_FIELDS,
                 key: str = "id") -> DataFrame:
    """Records as they stood at ``as_of``: each record's latest version at or before it,
    left out when that version is a deletion or there is none."""
    latest = _latest(changes.where(F.col("ts") <= F.lit(as_of)), key)
    return latest.where(~F.col("deleted")).select(
        key, "revision_id", F.col("ts").alias("version_ts"), *fields
    )


def states_at(changes: DataFrame, asked: DataFrame, fields=EMPLOYEE_FIELDS, key: str = "id", at: str = "at",
              span: str = "month") -> DataFrame:
    """Records as they stood at many instants: ``revert_as_of`` for each row ``(key, at)`` of ``asked``.

    Repeated questions are answered once; those with a null, or about a record that was deleted
    or not there yet, give no row. Versions and questions meet by record and calendar ``span``, and
    each span opens with the last version of the spans before it. So even the whole history of one
    record is spread over many tasks, and a task sorts the versions of one span at most.
    """
    version = F.struct("ts", "revision_id", "deleted", *fields)
    rows = changes.select(F.col(key).alias("_key"), F.col("ts").alias("_at"), version.alias("_version")).unionByName(
        asked.select(F.col(key).alias("_key"), F.col(at).alias("_at")).distinct(), allowMissingColumns=True)
    rows = rows.where("_key is not null and _at is not null").withColumn("_span", F.date_trunc(span, "_at"))

    before = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    opening = rows.groupBy("_key", "_span").agg(F.max("_version").alias("_last")).select(
        "_key", "_span", F.max("_last").over(before).alias("_opening"))
    # Versions come before questions of the same instant.
    so_far = Window.partitionBy("_key", "_span").orderBy("_at", F.col("_version").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    answered = rows.withColumn("_latest", F.max("_version").over(so_far)).where("_version is null")
    found = answered.join(opening, ["_key", "_span"]).select(
        F.col("_key").alias(key), F.col("_at").alias(at), F.coalesce("_latest", "_opening").alias("_state"))
    return found.where("not _state.deleted").select(
        key, at, "_state.revision_id", F.col("_state.ts").alias("version_ts"), *[f"_state.{f}" for f in fields])


def recover_deleted(changes: DataFrame, current: DataFrame, fields=EMPLOYEE_FIELDS,
                    key: str = "id") -> DataFrame:
    """Records whose latest version is a deletion and that are absent from the current
    table, with the state stored on the deletion."""
    latest = _latest(changes, key).where(F.col("deleted"))
    gone = latest.join(current.select(key), key, "left_anti")
    return gone.select(
        key, "revision_id", F.col("ts").alias("deleted_at"), F.col("user_name").alias("deleted_by"),
        *fields,
    )


def deleted_records(changes: DataFrame, fields, key: str = "id") -> DataFrame:
    """Records whose latest version is a deletion, with the fields of that version."""
    return _latest(changes, key).where(F.col("deleted")).select(key, *fields)
