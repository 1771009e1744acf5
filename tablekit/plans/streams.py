"""Streaming jobs over landed table files: each job streams the files of one table from
the input folder, runs until the available input is processed and returns what its sink
holds. Rerunning a job resumes from its checkpoint, so nothing is processed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators import messaging
from tablekit.session import job_dir
from tablekit.sources.storage import is_folder
from tablekit.sources.tables import read_table, table_path
from tablekit.streaming import messages as msg_stream
from tablekit.streaming import temperature as temp_stream
from tablekit.streaming.common import configure_streaming, file_stream, run_until_caught_up


def table_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """A stream of one table's files, whether it is a folder of them or a single file.

    A single file can't be streamed by its own path, so its folder is filtered by its name.
    """
    configure_streaming(spark)
    if is_folder(spark, table_path(root, name)):
        return file_stream(spark, table_path(root, name), schema)
    return file_stream(spark, root, schema, name_glob=f"{name}.parquet")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "device_messages", msg_stream.MESSAGE_SCHEMA)


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return messaging.device_registry(read_table(spark, root, "registry_changes"))


def registered_only(spark: SparkSession, root: str) -> DataFrame:
    """Stream the message files, keeping only registered devices' traffic."""
    ws = job_dir(spark, "registered_only", table_path(root, "device_messages"), table_path(root, "registry_changes"))
    stream = msg_stream.registered_stream(_messages(spark, root), _registry(spark, root))
    run_until_caught_up(msg_stream.append_to_files(stream, f"{ws}/out", f"{ws}/checkpoint"))
    return spark.read.schema(msg_stream.MESSAGE_SCHEMA).parquet(f"{ws}/out")


def subscribe_topic(spark: SparkSession, root: str, topic_filter: str = "test/+") -> DataFrame:
    """Stream the message files through a topic subscription."""
    ws = job_dir(spark, "subscribe_topic", table_path(root, "device_messages"), topic_filter)
    stream = messaging.subscribe_topic(_messages(spark, root), topic_filter)
    run_until_caught_up(msg_stream.append_to_files(stream, f"{ws}/out", f"{ws}/checkpoint"))
    return spark.read.schema(
        "device string, topic string, ts timestamp, received_at timestamp, message string, sequence bigint"
    ).parquet(f"{ws}/out")


def dedupe_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stream the message files into a store that holds each publish once, with its first arrival."""
    ws = job_dir(spark, "dedupe_deliveries", table_path(root, "device_messages"))
    msg_stream.run_store(_messages(spark, root), f"{ws}/store", f"{ws}/checkpoint")
    return msg_stream.stored_messages(spark, f"{ws}/store").select(*messaging.ENVELOPE)


def device_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream-ingest the messages into the day-partitioned store and return its rows."""
    ws = job_dir(spark, "device_message_ingest", table_path(root, "device_messages"),
                 table_path(root, "registry_changes"))
    msg_stream.ingest(_messages(spark, root), _registry(spark, root), f"{ws}/store", f"{ws}/checkpoint")
    return msg_stream.stored_messages(spark, f"{ws}/store").select(*msg_stream.INGEST_COLUMNS)


def sequence_gaps_live(spark: SparkSession, root: str) -> DataFrame:
    """Stream the message files into a report on lost messages that late arrivals correct."""
    ws = job_dir(spark, "sequence_gaps_live", table_path(root, "device_messages"))
    msg_stream.run_sequence_report(_messages(spark, root), ws, f"{ws}/checkpoint")
    return msg_stream.current_sequence_report(spark, ws)


def temperature_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed measurement lines into the incrementally maintained report."""
    ws = job_dir(spark, "temperature_incremental", table_path(root, "temperature_lines"))
    lines = table_stream(spark, root, "temperature_lines", temp_stream.LINE_SCHEMA)
    temp_stream.run(lines, f"{ws}/out", f"{ws}/checkpoint")
    return temp_stream.current_report(spark, f"{ws}/out")
