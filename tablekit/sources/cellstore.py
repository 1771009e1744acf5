"""A versioned key-value cell store kept as Parquet snapshots.

Each put writes a new snapshot next to the old ones; a reader of an older snapshot is
never disturbed, and repeating a put under the same name is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators.cells import STORE_COLUMNS, kv_put
from tablekit.sources.storage import snapshots, write_snapshot

STORE_SCHEMA = "row_key string, family string, qualifier string, value string, ts bigint"


def latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot of the store (empty when there is none)."""
    done = snapshots(spark, root)
    if not done:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.parquet(f"{root}/snapshot={done[-1]}").select(*STORE_COLUMNS)


def put(spark: SparkSession, root: str, cells: DataFrame, name: str, max_versions: int = 3) -> DataFrame:
    """Upsert ``cells`` (store rows with their version ts) as snapshot ``name``.

    The put is applied to the newest snapshot older than ``name``, so a retried put
    gives the same store. Returns the snapshot.
    """
    older = [s for s in snapshots(spark, root) if s < name]
    base = (
        spark.read.parquet(f"{root}/snapshot={older[-1]}").select(*STORE_COLUMNS)
        if older else spark.createDataFrame([], STORE_SCHEMA)
    )
    path = write_snapshot(kv_put(base, cells, max_versions), root, name)
    return spark.read.parquet(path).select(*STORE_COLUMNS)
