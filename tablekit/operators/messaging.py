"""Device messaging: message envelopes ``(device, topic, payload, ts, received_at)``
received over an at-least-once channel, the device registry and delivery attempts.

Every operator here works on batch DataFrames; the stateless ones also work unchanged
on streaming DataFrames (see ``tablekit.streaming.messages`` for the stateful ones).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.jsontext import single_key_object
from tablekit.functions.topics import matches_topic
from tablekit.operators.ordered import with_previous
from tablekit.sources.documents import scan_documents

ENVELOPE = ["device", "topic", "payload", "ts", "received_at"]
# A publish is identified by these columns; a null payload equals a null payload.
PUBLISH_KEY = ["device", "topic", "payload", "ts"]
# Declared payload schemas: device payloads carry message and sequence, client payloads msg.
PAYLOAD_SCHEMA = [("message", "string"), ("sequence", "bigint"), ("msg", "string")]
# Seconds after publishing beyond which a message counts as late.
LATE_SECONDS = 60


def publish_messages(messages: DataFrame, topic: str = "relay") -> DataFrame:
    """Outgoing client messages for device texts: topic ``<topic>/<device>`` and payload
    ``{"msg": <text>}`` as the client writes it. Rows without a string ``message`` field
    in a JSON-object payload are skipped. Nothing is sent."""
    rows = scan_documents(messages, "payload", [("message", "string")], ["device", "ts"]).where("message is not null")
    return rows.select(
        "device",
        F.concat(F.lit(topic + "/"), F.col("device")).alias("topic"),
        single_key_object("msg", F.col("message")).alias("payload"),
        "ts",
    )


def device_registry(changes: DataFrame) -> DataFrame:
    """Fold a registry change log into the registered devices.

    Only changes after the last ``delete_all`` count. Per device the counted change with
    the greatest ``change_id`` decides: ``create`` registers, ``delete`` removes. The
    row reports that deciding create's id, time, thing type and address.
    """
    # The last wipe is one number: aggregated once, then used as a literal filter.
    wipe = changes.where(F.col("op") == "delete_all").agg(F.max("change_id")).first()[0]
    counted = changes.where(F.col("op").isin("create", "delete") & F.col("device").isNotNull())
    if wipe is not None:
        counted = counted.where(F.col("change_id") > F.lit(wipe))
    decided = counted.groupBy("device").agg(
        F.max_by(F.struct("op", "change_id", "ts", "thing_type", "ip"), "change_id").alias("_d")
    )
    return decided.where(F.col("_d.op") == "create").select(
        "device",
        F.col("_d.change_id").alias("created_change_id"),
        F.col("_d.ts").alias("created_at"),
        F.col("_d.thing_type").alias("thing_type"),
        F.col("_d.ip").alias("ip"),
    )


def registered_only(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Messages of registered devices, unchanged; others are dropped silently. Works as a
    stream-static join when ``messages`` is a stream."""
    return messages.join(registry.select("device"), "device", "left_semi")


def subscribe_topic(messages: DataFrame, topic_filter: str) -> DataFrame:
    """Messages whose topic matches the filter, with ``message`` and ``sequence`` decoded
    (null when the payload does not decode)."""
    chosen = messages.where(matches_topic(F.col("topic"), topic_filter))
    return scan_documents(chosen, "payload", PAYLOAD_SCHEMA[:2], ["device", "topic", "ts", "received_at"],
                          keep_invalid=True).drop("valid")


def dedupe_deliveries(messages: DataFrame) -> DataFrame:
    """One row per publish, the first arrival (least ``received_at``); a grouped minimum
    with map-side combining, so redeliveries never meet in one task as whole lists."""
    return messages.groupBy(*PUBLISH_KEY).agg(F.min("received_at").alias("received_at")) \
        .select(*ENVELOPE)


def decode_payloads(messages: DataFrame, keep_invalid: bool = True) -> DataFrame:
    """Envelopes with ``message``, ``sequence`` and ``msg`` decoded and ``valid`` = the
    payload is a JSON object."""
    out = scan_documents(messages, "payload", PAYLOAD_SCHEMA, messages.columns, keep_invalid=True)
    return out if keep_invalid else out.where("valid")


# Length of the time slices a device's sequence is cut into for ordering.
SLICE_SECONDS = 60


def label_steps(steps: DataFrame, key: str) -> DataFrame:
    """Name the steps from ``prev_seq`` to ``next_seq`` that don't rise by one; others go."""
    prev, nxt = F.col("prev_seq"), F.col("next_seq")
    # Wider than bigint, so that steps between its limits don't overflow.
    step = nxt.cast("decimal(20,0)") - prev.cast("decimal(20,0)")
    kind = F.when(step > 1, "gap").when(step == 0, "repeat").when(step < 0, "restart")
    return steps.select(
        key, kind.alias("kind"), "prev_seq", "next_seq",
        F.when(kind == "gap", step - 1).otherwise(F.lit(0)).try_cast("long").alias("missing"), "at",
    ).where(F.col("kind").isNotNull())


def sequence_steps(seqs: DataFrame, key: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The steps of :func:`label_steps` between neighbouring rows (ts, received_at, sequence) of each ``key``.

    Each key's sequence is cut into time slices of ``slice_seconds``, so a very active one is spread
    over many tasks; slices are linked through one summary row each.
    """
    time_slice = F.floor(F.unix_micros("ts") / F.lit(slice_seconds * 1_000_000))
    stepped = with_previous(seqs, key, time_slice, ["ts", "received_at", "sequence"], ["sequence"])
    return label_steps(stepped.select(
        key, F.col("prev_sequence").alias("prev_seq"), F.col("sequence").alias("next_seq"), F.col("ts").alias("at")), key)


def sequence_gaps(deduped: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Non-consecutive sequence steps per device: ``repeat``, ``gap`` (with the count of
    missing numbers) and ``restart``."""
    seqs = decode_payloads(deduped, keep_invalid=False).where(F.col("sequence").isNotNull()) \
        .select("device", "ts", "received_at", "sequence")
    return sequence_steps(seqs, "device", slice_seconds)


def latest_per_device(messages: DataFrame, n: int = 90, salts: int = 16) -> DataFrame:
    """Each device's ``n`` newest messages (ts, then received_at, descending), ranked
    from 1.

    Top-n is taken first within ``(device, salt)`` slices and then over the at most
    ``n * salts`` survivors of each device, so a very active device is ranked by many
    tasks. The result equals a direct top-n per device.
    """
    order = [F.col("ts").desc(), F.col("received_at").desc(), F.col("topic"), F.col("payload")]
    salt = F.pmod(F.xxhash64("topic", "payload", "ts", "received_at"), F.lit(salts))
    sliced = messages.select(*ENVELOPE, salt.alias("_salt"))
    first = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy("device", "_salt").orderBy(*order))
    ).where(F.col("_r") <= n)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("device").orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select(
        "device", F.col("rank").cast("int"), "topic", "payload", "ts", "received_at"
    )


def first_attempt_failed(channel: Column, errcode: Column) -> Column:
    """A custom-channel send fails only on errcode 40051; a template send succeeds only
    on errcode 0 (so a null code is success on custom and failure on template)."""
    return (
        ((channel == "custom") & F.coalesce(errcode == 40051, F.lit(False)))
        | ((channel == "template") & ~F.coalesce(errcode == 0, F.lit(False)))
    )


# The channel a failed first attempt falls back to.
OTHER_CHANNEL = {"custom": "template", "template": "custom"}


def delivery_fallback(attempts: DataFrame) -> DataFrame:
    """Messages whose first attempt failed, with the channel to fall back to and whether
    a fallback attempt is logged. Nothing is sent."""
    firsts = attempts.where(F.col("attempt_no") == 1).groupBy("message_id").agg(
        F.min_by(F.struct("recipient", "channel", "errcode"), F.struct("attempted_at", "attempt_id")).alias("_f")
    )
    seconds = attempts.where(F.col("attempt_no") == 2).select("message_id").distinct() \
        .withColumn("fallback_logged", F.lit(True))
    failed = firsts.where(first_attempt_failed(F.col("_f.channel"), F.col("_f.errcode")))
    other = F.create_map(*[F.lit(x) for kv in OTHER_CHANNEL.items() for x in kv])
    return failed.join(seconds, "message_id", "left").select(
        "message_id",
        F.col("_f.recipient").alias("recipient"),
        F.col("_f.channel").alias("first_channel"),
        F.col("_f.errcode").alias("errcode"),
        other[F.col("_f.channel")].alias("fallback_channel"),
        F.coalesce("fallback_logged", F.lit(False)).alias("fallback_logged"),
    )


def delivery_outcomes(attempts: DataFrame) -> DataFrame:
    """How each month's messages fared, by the channel they were first sent on.

    The month is that of the first attempt. Each message counts once: ``first_ok``, ``rescued`` by a
    fallback, ``lost`` with every fallback, or ``not_retried``. A message without a first attempt
    isn't counted, and an attempt logged twice changes nothing.
    """
    failed = first_attempt_failed(F.col("channel"), F.col("errcode"))
    first, second = F.col("attempt_no") == 1, F.col("attempt_no") == 2
    fates = attempts.groupBy("message_id").agg(
        F.min(F.when(first, F.struct("attempted_at", "attempt_id", "channel", failed.alias("failed")))).alias("first"),
        F.count_if(second).alias("retries"), F.count_if(second & ~failed).alias("saved"),
    ).where(F.col("first").isNotNull())
    lost = F.col("first.failed")
    counts = {
        "messages": F.lit(True), "first_ok": ~lost, "rescued": lost & (F.col("saved") > 0),
        "lost": lost & (F.col("retries") > 0) & (F.col("saved") == 0), "not_retried": lost & (F.col("retries") == 0),
    }
    return fates.groupBy(
        F.trunc("first.attempted_at", "month").alias("month"), F.col("first.channel").alias("first_channel"),
    ).agg(*[F.count_if(rule).alias(name) for name, rule in counts.items()])


def device_activity(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """One health row per device seen in the messages: registration, kept messages,
    redeliveries, gaps, missing numbers, restarts, late arrivals and active period.

    One aggregation per publish gives its first arrival, its copies and its late copies;
    every per-device count is rolled up from that, and sequence steps are read from the
    same first arrivals.
    """
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {LATE_SECONDS} SECONDS")
    publishes = messages.groupBy(*PUBLISH_KEY).agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(late).alias("_late"),
    )
    per_device = publishes.groupBy("device").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redeliveries"),
        F.sum("_late").alias("late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    steps = sequence_gaps(publishes.select(*ENVELOPE)).groupBy("device").agg(
        F.count_if(F.col("kind") == "gap").alias("gaps"),
        F.sum(F.when(F.col("kind") == "gap", F.col("missing")).otherwise(0)).alias("missing"),
        F.count_if(F.col("kind") == "restart").alias("restarts"),
    )
    reg = registry.select("device").distinct().withColumn("registered", F.lit(True))
    out = per_device.join(steps, "device", "left").join(reg, "device", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "device",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.col("messages").cast("long"),
        F.col("redeliveries").cast("long"),
        F.coalesce("gaps", zero).alias("gaps"),
        F.coalesce("missing", zero).cast("long").alias("missing"),
        F.coalesce("restarts", zero).alias("restarts"),
        F.col("late").cast("long"),
        "first_ts",
        "last_ts",
    )
