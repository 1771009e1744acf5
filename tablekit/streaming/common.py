"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablekit.session import configure_session

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """UTC session settings plus the RocksDB state store, which keeps large keyed state
    on local disk with changelog checkpoints instead of in executor memory."""
    configure_session(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return spark


def file_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                name_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files landing in ``folder`` (optionally only names matching
    ``name_glob``), read under a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"
