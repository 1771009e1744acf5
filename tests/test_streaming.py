"""Streaming jobs equal their batch definitions however input is split, batched and
restarted."""

import datetime as dt

from pyspark.sql import functions as F

from tablekit.operators import messaging
from tablekit.operators.readings import usable_readings
from tablekit.operators import stats
from tablekit.plans.temperature import report_from_grains
from tablekit.streaming import messages as msg_stream
from tablekit.streaming import temperature as temp_stream
from tablekit.streaming.common import configure_streaming, file_stream, run_until_caught_up


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files, one per slice of ``key``."""
    sliced = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    for p in range(parts):
        sliced.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")


def test_incremental_report_survives_restarts(spark, sf001, tmp_path):
    configure_streaming(spark)
    lines = spark.read.parquet(f"{sf001}/temperature_lines.parquet")
    staged = tmp_path / "staged"
    _land(lines, str(staged), 6, "path")
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts = sorted(p for p in staged.iterdir())
    for group in (parts[:2], parts[2:3], [], parts[3:]):
        for p in group:
            for f in p.glob("*.parquet"):
                f.rename(landing / f"{p.name}-{f.name}")
        stream = file_stream(spark, str(landing), temp_stream.LINE_SCHEMA, max_files_per_trigger=1)
        temp_stream.run(stream, out, ckpt)
    got = temp_stream.current_report(spark, out)
    want = report_from_grains(stats.rollup_grains(stats.partial_stats(usable_readings(lines))))
    assert _rows(got) == _rows(want)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == lines.count() - usable_readings(lines).count()


def test_ingest_equals_batch_definition(spark, sf001, tmp_path):
    configure_streaming(spark)
    msgs = spark.read.parquet(f"{sf001}/device_messages.parquet")
    changes = spark.read.parquet(f"{sf001}/registry_changes.parquet")
    registry = messaging.device_registry(changes)
    staged = tmp_path / "staged"
    _land(msgs, str(staged), 5, "received_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    parts = sorted(staged.iterdir(), reverse=True)
    for group in (parts[:1], parts[1:3], parts[3:], []):
        for p in group:
            for f in p.glob("*.parquet"):
                f.rename(landing / f"{p.name}-{f.name}")
        stream = file_stream(spark, str(landing), msg_stream.MESSAGE_SCHEMA, max_files_per_trigger=2)
        msg_stream.ingest(stream, registry, store, ckpt)
    got = msg_stream.stored_messages(spark, store).select(*msg_stream.INGEST_COLUMNS)
    want = messaging.decode_payloads(
        messaging.dedupe_deliveries(messaging.registered_only(msgs, registry)).withColumn("day", F.to_date("ts"))
    ).select(*msg_stream.INGEST_COLUMNS)
    assert _rows(got) == _rows(want)


def _stream_in_parts(spark, tmp_path, groups, run):
    """Land each group of rows as one file and run the stream after it, always from one checkpoint."""
    landing = tmp_path / "landing"
    landing.mkdir()
    for number, rows in enumerate(groups):
        staged = tmp_path / f"staged{number}"
        spark.createDataFrame(rows, msg_stream.MESSAGE_SCHEMA).coalesce(1).write.parquet(str(staged))
        next(staged.glob("*.parquet")).rename(landing / f"{number}.parquet")
        run(file_stream(spark, str(landing), msg_stream.MESSAGE_SCHEMA))


def _message(sequence, second, received=None, day=1, device="d"):
    # Made up for the test.
    ts = dt.datetime(2024, 3, day, 0, 0, second, tzinfo=dt.timezone.utc)
    arrived = ts + dt.timedelta(seconds=received or 0)
    return (device, "t", f'{{"sequence": {sequence}}}', ts, arrived)


def test_an_earlier_arrival_that_comes_later_replaces_the_stored_one(spark, tmp_path):
    configure_streaming(spark)
    store = str(tmp_path / "store")
    groups = [[_message(1, 0, 9), _message(5, 0, 1, day=2)], [_message(1, 0, 3)], [_message(1, 0, 7)]]
    _stream_in_parts(spark, tmp_path, groups, lambda stream: msg_stream.run_store(stream, store, str(tmp_path / "c")))
    stored = msg_stream.stored_messages(spark, store)
    assert _rows(stored.select("sequence", F.second("received_at"))) == [(1, 3), (5, 1)]
    # The day that later batches don't touch is still the first batch's copy.
    assert sum("merge=000000000000/day=2024-03-02" in name for name in stored.inputFiles()) == 1


def test_a_repeated_merge_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    write = msg_stream.store_messages(store)
    first = spark.createDataFrame([_message(1, 0)], msg_stream.MESSAGE_SCHEMA)
    write(first, 0)
    write(first, 0)
    write(first.limit(0), 1)
    assert msg_stream.stored_messages(spark, store).count() == 1


def test_live_sequence_report_is_corrected_by_late_messages(spark, tmp_path):
    configure_streaming(spark)
    store = str(tmp_path / "store")
    groups = [
        [_message(0, 0), _message(5, 50), _message(9, 10, day=3)],
        [_message(2, 20), _message(3, 30), _message(9, 10, day=3)],
        [_message(1, 10), _message(4, 40), _message(6, 5, day=2), _message(0, 59, day=3), _message(3, 1, device="e")],
    ]
    seen = []

    def run(stream):
        msg_stream.run_sequence_report(stream, store, str(tmp_path / "c"))
        report = msg_stream.current_sequence_report(spark, store)
        seen.append(sorted((r.device, r.kind, r.prev_seq, r.next_seq, r.missing) for r in report.collect()))

    _stream_in_parts(spark, tmp_path, groups, run)
    assert seen == [
        [("d", "gap", 0, 5, 4), ("d", "gap", 5, 9, 3)],
        [("d", "gap", 0, 2, 1), ("d", "gap", 3, 5, 1), ("d", "gap", 5, 9, 3)],
        [("d", "gap", 6, 9, 2), ("d", "restart", 9, 0, 0)],
    ]


def test_live_sequence_report_equals_the_batch_report(spark, sf0001, tmp_path):
    configure_streaming(spark)
    messages = spark.read.parquet(f"{sf0001}/device_messages.parquet")
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    _land(messages, landing, 3, "received_at")
    stream = spark.readStream.schema(msg_stream.MESSAGE_SCHEMA).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", "1").parquet(landing)
    msg_stream.run_sequence_report(stream, store, str(tmp_path / "c"))
    want = messaging.sequence_gaps(messaging.dedupe_deliveries(messages))
    assert _rows(msg_stream.current_sequence_report(spark, store)) == _rows(want)


def test_registered_only_stream_drops_unknown_devices(spark, sf0001, tmp_path):
    configure_streaming(spark)
    registry = messaging.device_registry(spark.read.parquet(f"{sf0001}/registry_changes.parquet"))
    stream = file_stream(spark, sf0001, msg_stream.MESSAGE_SCHEMA, name_glob="device_messages.parquet")
    q = msg_stream.append_to_files(msg_stream.registered_stream(stream, registry), str(tmp_path / "o"),
                                   str(tmp_path / "c"))
    run_until_caught_up(q)
    got = spark.read.parquet(str(tmp_path / "o"))
    known = {r.device for r in registry.collect()}
    assert {r.device for r in got.select("device").distinct().collect()} <= known
    msgs = spark.read.parquet(f"{sf0001}/device_messages.parquet")
    assert got.count() == msgs.where(F.col("device").isin(list(known))).count()
