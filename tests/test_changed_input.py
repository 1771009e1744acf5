"""Jobs over tables that change, tables stored as folders, and input without usable rows."""

import datetime as dt
import os

import pytest

from tablekit.operators import logs, messaging
from tablekit.plans import messages, records, streams, temperature
from tablekit.sources.documents import scan_documents
from tablekit.sources.tables import read_table

TABLES = ["device_messages", "registry_changes", "temperature_lines"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The tables of the smallest scale, each as a folder of three part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in TABLES:
        read_table(spark, source, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    streams.registered_only, streams.subscribe_topic, streams.dedupe_deliveries, streams.device_message_ingest,
    streams.temperature_incremental,
], ids=lambda job: job.__name__)
def test_streams_read_folders_like_single_files(spark, sf0001, folders, job):
    single, folder = job(spark, sf0001), job(spark, folders)
    assert single.count() == folder.count() > 0
    assert single.exceptAll(folder).count() == 0


def test_report_without_a_usable_line(spark, tmp_path):
    lines = spark.createDataFrame([("/landing/notes.txt", 1, "A,TMAX,x")], "path string, line_no int, line string")
    lines.write.parquet(f"{tmp_path}/temperature_lines.parquet")
    assert temperature.temperature_report_job(spark, str(tmp_path)).collect() == []
    assert temperature.temperature_quarantine_job(spark, str(tmp_path)).count() == 1
    assert temperature.load_readings_table_job(spark, str(tmp_path)).collect() == []


def test_ingest_without_registered_devices(spark, folders, tmp_path):
    read_table(spark, folders, "device_messages").write.parquet(f"{tmp_path}/device_messages.parquet")
    read_table(spark, folders, "registry_changes").limit(0).write.parquet(f"{tmp_path}/registry_changes.parquet")
    assert streams.device_message_ingest(spark, str(tmp_path)).collect() == []


def test_impossible_log_times_are_null(spark):
    line = "[{}] [middlewares.process_view:41] INFO: 请求: /a, method: GET, 执行时间: 0.5, 进程信息: web-1"
    rows = [("f", 1, line.format("2024-02-30 08:00:00,000")), ("f", 2, line.format("2024-02-29 08:00:00,000"))]
    frame = spark.createDataFrame(rows, "log_file string, line_no long, value string")
    parsed = {r.line_no: r.ts for r in logs.parse_request_logs(frame).collect()}
    assert parsed == {1: None, 2: dt.datetime(2024, 2, 29, 8)}
    zoned = {r.line_no: r.utc_time for r in logs.normalize_log_timezones(frame, "Asia/Shanghai").collect()}
    assert zoned[1] is None and zoned[2] is not None


def test_sequences_at_the_limits_of_their_type(spark):
    # Made-up device messages.
    top = 2**63 - 1
    rows = [("d", "t", f'{{"message": "m", "sequence": {n}}}', dt.datetime(2024, 1, 1, 0, 0, i), dt.datetime(2024, 1, 2))
            for i, n in enumerate([top - 1, top, top, 0, 3])]
    frame = spark.createDataFrame(rows, "device string, topic string, payload string, ts timestamp, received_at timestamp")
    found = [(r.kind, r.missing) for r in messaging.sequence_gaps(frame).orderBy("at").collect()]
    assert found == [("repeat", 0), ("restart", 0), ("gap", 2)]


def test_only_whole_json_objects_count(spark):
    # Made-up payloads.
    good = ['{"message": "a"}', ' {"message": "b", "message": "a"} ']
    bad = ['{"message": "a"} junk', '{"message": "a"}, {"x": 1}', '{"message": "a"}]', '{"message": "a"}, "x": 1', "[]", "", None]
    messages.configure_session(spark)
    frame = spark.createDataFrame([(t,) for t in good + bad], "payload string")
    found = scan_documents(frame, "payload", [("message", "string")], ["payload"]).collect()
    assert sorted(r.payload for r in found) == sorted(good) and {r.message for r in found} == {"a"}


def test_database_tables_can_be_written_again_by_a_session_that_does_not_know_them(spark, sf0001):
    first = records.database_table_io(spark, sf0001).count()
    for database in [d.name for d in spark.catalog.listDatabases()]:
        for table in spark.catalog.listTables(database):
            if not table.isTemporary:
                spark.sql(f"DROP TABLE `{database}`.`{table.name}`")
    assert records.database_table_io(spark, sf0001).count() == first
