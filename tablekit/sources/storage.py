"""Atomic, write-once table folders on the cluster file system.

A table folder appears only when its write has finished: data is written to a staging
folder next to the target and renamed into place. A folder that exists is therefore
complete, and writing to it again does nothing. That makes every job that writes this
way safe to rerun and safe to retry after a lost executor or a failed driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _rename_no_replace(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; False when ``dst`` already exists.

    ``FileContext.rename`` without the overwrite option is atomic and refuses an existing
    target, so two concurrent writers cannot nest one result inside the other (the plain
    ``FileSystem.rename`` would move the source into an existing folder).
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    hadoop_fs = jvm.org.apache.hadoop.fs
    conf = sc._jsc.hadoopConfiguration()
    src_path, dst_path = hadoop_fs.Path(src), hadoop_fs.Path(dst)
    try:
        context = hadoop_fs.FileContext.getFileContext(dst_path.toUri(), conf)
    except Exception:
        context = None
    if context is not None:
        options = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.NONE
        try:
            context.rename(src_path, dst_path, options)
            return True
        except Exception as exc:
            if exists(spark, dst):
                return False
            raise RuntimeError(f"could not move {src} to {dst}") from exc
    fs = dst_path.getFileSystem(conf)
    if fs.exists(dst_path):
        return False
    return bool(fs.rename(src_path, dst_path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def write_once(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> bool:
    """Write ``df`` to ``path`` unless a complete table is already there.

    Returns True when this call wrote the table. The staging folder is removed only if
    this call created it and the write failed.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return False
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    fs, staging_path = _fs_path(spark, staging)
    try:
        writer.save(staging)
        _, target = _fs_path(spark, path)
        fs.mkdirs(target.getParent())
        if not _rename_no_replace(spark, staging, path):
            fs.delete(staging_path, True)
            return False
    except BaseException:
        if fs.exists(staging_path):
            fs.delete(staging_path, True)
        raise
    return True


def write_snapshot(df: DataFrame, root: str, snapshot: str, **kwargs) -> str:
    """Write ``df`` as snapshot ``snapshot`` under ``root`` (write-once) and return its path.

    Snapshots are never overwritten, so a reader of an older snapshot is never disturbed
    and a retried write with the same name is a no-op.
    """
    path = f"{root.rstrip('/')}/snapshot={snapshot}"
    write_once(df, path, **kwargs)
    return path


def snapshots(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete snapshots under ``root``, in name order."""
    return [
        name.split("=", 1)[1]
        for name in list_children(spark, root)
        if name.startswith("snapshot=") and ".staging-" not in name
    ]


def write_tables_once(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> bool:
    """Write several tables as one unit: all of them appear under ``path`` or none does.

    Each table is written to ``<staging>/<name>`` and the staging folder is renamed to
    ``path`` only after every write has finished.
    """
    first = next(iter(tables.values()))
    spark = first.sparkSession
    if exists(spark, path):
        return False
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    fs, staging_path = _fs_path(spark, staging)
    try:
        for name, df in tables.items():
            df.write.mode("errorifexists").format(fmt).save(f"{staging}/{name}")
        _, target = _fs_path(spark, path)
        fs.mkdirs(target.getParent())
        if not _rename_no_replace(spark, staging, path):
            fs.delete(staging_path, True)
            return False
    except BaseException:
        if fs.exists(staging_path):
            fs.delete(staging_path, True)
        raise
    return True
