"""Session settings the jobs rely on, and where jobs keep what they write."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    Calendar dates (days, months, years) are computed in UTC, so the session zone is
    set to UTC. Adaptive execution coalesces small shuffle partitions and splits
    skewed join partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Standard JSON allows a repeated name in an object; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. A job
    never falls back to a machine-local folder: on a cluster that would lose data when
    an executor goes away.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return base.rstrip("/")


def input_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, lengths and modification times of the files under ``path``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    )
    count, mixed = files.agg(F.count("*"), F.bit_xor("file")).first()
    return f"{count}:{mixed}"


def job_dir(spark: SparkSession, job: str, *inputs: str, tables: Sequence[str] = ()) -> str:
    """Folder for one job's outputs.

    Its name carries a digest of ``inputs``, the job's input locations and parameters, and of the
    files of each of ``tables``. A changed table or parameter therefore gets a new folder,
    and a rerun over the same input finds its outputs and leaves them as they are. Jobs that
    follow a growing table from run to run name it among ``inputs`` only.
    """
    parts = [*inputs, *tables, *[input_state(spark, table) for table in tables]]
    digest = hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/tablekit/{job}/{digest}"
