"""A table whose partitions are replaced by whole new copies, under a manifest.

A merge reads and rewrites only the partitions that the new rows fall into. The copies go to a
folder of their own, and one atomic rename publishes the manifest that names, for each partition,
the folder with its current rows. Readers therefore see all of a merge or nothing, and a merge that
was stopped halfway is repeated with the same result. Replaced copies stay on disk for readers of
older manifests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.storage import list_children, snapshots, write_once, write_snapshot

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _manifest(spark: SparkSession, root: str, before: str | None = None) -> dict[str, str]:
    """The folder of each partition's current rows, as of the last merge (before ``before``)."""
    done = [name for name in snapshots(spark, f"{root}/manifest") if before is None or name < before]
    if not done:
        return {}
    rows = spark.read.schema("part string, merge string").parquet(f"{root}/manifest/snapshot={done[-1]}").collect()
    return {row["part"]: row["merge"] for row in rows}


def _read(spark: SparkSession, root: str, by: str, schema: str, folders: dict[str, str]) -> DataFrame:
    paths = [f"{root}/data/merge={merge}/{by}={part}" for part, merge in sorted(folders.items())]
    if not paths:
        return spark.createDataFrame([], schema)
    # Only date-like partition values are used here, so their folder names need no escaping.
    return spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*paths).drop("merge")


def _written_parts(spark: SparkSession, path: str, by: str) -> list[str]:
    """Partition values present under ``path``."""
    return [child.split("=", 1)[1] for child in list_children(spark, path) if child.startswith(f"{by}=")]


def read_partitions(spark: SparkSession, root: str, by: str, schema: str, parts: list[str] | None = None) -> DataFrame:
    """The current rows, of all partitions or only of those named; ``schema`` includes ``by``."""
    found = _manifest(spark, root)
    chosen = found if parts is None else {part: found[part] for part in parts if part in found}
    return _read(spark, root, by, schema, chosen)


def touched_partitions(rows: DataFrame, by: str) -> list[str]:
    """Names of the partitions of ``rows``: as many as there are days in them, not rows."""
    named = rows.select(F.coalesce(F.col(by).cast("string"), F.lit(NULL_PARTITION)).alias("part")).distinct()
    return sorted(row["part"] for row in named.collect())


def merge_partitions(rows: DataFrame, root: str, name: str, by: str, schema: str, parts: list[str],
                     combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the partitions ``parts`` by ``combine(current rows, rows)``, once for each ``name``.

    Merges are applied in name order. A name that was merged before changes nothing.
    """
    spark = rows.sparkSession
    if not parts or name in snapshots(spark, f"{root}/manifest"):
        return
    current = _manifest(spark, root, before=name)
    stored = _read(spark, root, by, schema, {part: current[part] for part in parts if part in current})
    write_once(combine(stored, rows).select(*stored.columns), f"{root}/data/merge={name}", partition_by=[by])
    written = _written_parts(spark, f"{root}/data/merge={name}", by)
    kept = {part: merge for part, merge in current.items() if part not in parts} | {part: name for part in written}
    manifest = spark.createDataFrame(sorted(kept.items()), "part string, merge string").coalesce(1)
    write_snapshot(manifest, f"{root}/manifest", name)
