"""Streaming device-message jobs: registered-only traffic, topic subscriptions,
redelivery removal and the day-partitioned message store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators import messaging
from tablekit.sources.partitions import merge_partitions, read_partitions, touched_partitions
from tablekit.streaming.common import batch_name, run_until_caught_up

MESSAGE_SCHEMA = "device string, topic string, payload string, ts timestamp, received_at timestamp"


def append_to_files(stream: DataFrame, out: str, checkpoint: str, partition_by=None,
                    trigger_once: bool = True):
    """Append a stateless stream to a Parquet folder through the file sink."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", out).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def registered_stream(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Stream-static join: traffic of registered devices only."""
    return messaging.registered_only(messages, registry)


#: What the day store holds for each publish.
STORED = ("device string, topic string, payload string, ts timestamp, received_at timestamp, day date, "
          "message string, sequence bigint, msg string, valid boolean")
INGEST_COLUMNS = ["device", "topic", "payload", "ts", "received_at", "day", "message", "sequence", "msg", "valid"]


def first_arrivals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per publish, the earliest arrival among the stored rows and the new ones."""
    rest = [c for c in stored.columns if c not in messaging.PUBLISH_KEY]
    both = stored.unionByName(arrived.select(*stored.columns))
    return both.groupBy(*messaging.PUBLISH_KEY).agg(
        F.min_by(F.struct(*rest), "received_at").alias("first")).select(*messaging.PUBLISH_KEY, "first.*")


def store_messages(store: str, after: Callable[[SparkSession, str, list[str]], None] | None = None):
    """A ``foreachBatch`` writer that keeps each publish once in ``store``, by day.

    All arrivals of a publish have its ``ts``, so they fall on one day. A batch rewrites only the
    days it touches, and no state is held between batches, however late a redelivery comes. Batches
    are told apart by their ids, so a store belongs to one checkpoint. ``after`` is called with
    the batch's name and days once they are stored.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = messaging.decode_payloads(batch.select(*messaging.ENVELOPE).withColumn("day", F.to_date("ts")))
        days = touched_partitions(arrived, "day")
        merge_partitions(arrived, store, batch_name(batch_id), "day", STORED, days, first_arrivals)
        if after is not None and days:
            after(batch.sparkSession, batch_name(batch_id), days)

    return write


def stored_messages(spark: SparkSession, store: str) -> DataFrame:
    """Every publish in the store, once."""
    return read_partitions(spark, store, "day", STORED)


def run_store(messages: DataFrame, store: str, checkpoint: str, after=None) -> None:
    """Bring the store up to date with the available input; a later call resumes from the checkpoint."""
    run_until_caught_up(
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(store_messages(store, after)).trigger(availableNow=True).start())


def ingest(messages: DataFrame, registry: DataFrame, store: str, checkpoint: str) -> None:
    """Keep registered devices, drop redeliveries, decode payloads and store by day."""
    run_store(registered_stream(messages, registry), store, checkpoint)


#: Steps between sequences inside one day, with each device's first and last sequence of the day.
STEPS = "device string, kind string, prev_seq bigint, next_seq bigint, missing bigint, at timestamp, day date"


def _daily_steps(messages: DataFrame) -> DataFrame:
    """The sequence report of every device and day by itself, and where its days begin and end."""
    seqs = messages.where("valid and sequence is not null").select("device", "day", "ts", "received_at", "sequence")
    inside = messaging.sequence_steps(seqs.withColumn("place", F.struct("device", "day")), "place").select(
        "place.device", "kind", "prev_seq", "next_seq", "missing", "at", "place.day")
    order = F.struct("ts", "received_at", "sequence")
    ends = seqs.groupBy("device", "day").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    none = F.lit(None).cast("long")
    return inside.unionAll(ends.select(
        "device", F.lit("first"), none, F.col("first.sequence"), none, F.col("first.ts"), "day",
    )).unionAll(ends.select("device", F.lit("last"), F.col("last.sequence"), none, none, F.col("last.ts"), "day"))


def run_sequence_report(messages: DataFrame, store: str, checkpoint: str) -> None:
    """Keep the messages and the report on their sequences up to date with the available input.

    A late message changes only its own day: the steps of that day are worked out again.
    """
    def refresh(spark: SparkSession, name: str, days: list[str]) -> None:
        rows = read_partitions(spark, f"{store}/messages", "day", STORED, days)
        merge_partitions(_daily_steps(rows), f"{store}/steps", name, "day", STEPS, days, lambda stored, new: new)

    run_store(messages, f"{store}/messages", checkpoint, refresh)


def current_sequence_report(spark: SparkSession, store: str) -> DataFrame:
    """The report as of the last batch: steps inside days, and those from one day to the next."""
    steps = read_partitions(spark, f"{store}/steps", "day", STEPS)
    ends = steps.where(F.col("kind").isin("first", "last")).groupBy("device", "day").agg(
        F.max("next_seq").alias("next_seq"), F.max("prev_seq").alias("last_seq"),
        F.min("at").alias("at"))
    before = F.lag("last_seq").over(Window.partitionBy("device").orderBy("day"))
    links = messaging.label_steps(ends.select("device", before.alias("prev_seq"), "next_seq", "at"), "device")
    return steps.where(~F.col("kind").isin("first", "last")).drop("day").unionByName(links)


def keep_latest(n: int, store: str):
    """A ``foreachBatch`` writer keeping each device's ``n`` newest messages: every batch
    merges the previous snapshot with its rows and writes the next snapshot under its
    batch id, so the state is at most ``n`` rows per device."""
    from tablekit.sources.storage import snapshots, write_snapshot

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = batch_name(batch_id)
        older = [s for s in snapshots(spark, store) if s < name]
        rows = batch.select(*messaging.ENVELOPE)
        if older:
            prev = spark.read.parquet(f"{store}/snapshot={older[-1]}").select(*messaging.ENVELOPE)
            rows = prev.unionByName(rows)
        write_snapshot(messaging.latest_per_device(rows, n), store, name)

    return write


def run_keep_latest(messages: DataFrame, store: str, checkpoint: str, n: int = 90):
    return (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(keep_latest(n, store)).trigger(availableNow=True).start()
    )


def latest_snapshot(spark: SparkSession, store: str) -> DataFrame:
    from tablekit.sources.storage import snapshots

    done = snapshots(spark, store)
    return spark.read.parquet(f"{store}/snapshot={done[-1]}")
