"""Messaging and log operators on small hand-made inputs."""

import datetime as dt
import json

import pytest

from tablekit.functions.topics import topic_filter_regex
from tablekit.operators import logs, messaging
from tablekit.plans import messages as jobs

ENV = "device string, topic string, payload string, ts timestamp, received_at timestamp"
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("flt,topic,hit", [
    ("test", "test/d1", False), ("test/+", "test/d1", True), ("test/#", "test/d1", True),
    ("test/#", "test", True), ("test/+", "test", False), ("test/+", "Test/d1", False),
    ("test/+", "test/d1/", False), ("test/+", "test/", True), ("#", "a/b", True),
    ("sensors/+/telemetry", "sensors/x/telemetry", True), ("a.b/+", "axb/c", False),
])
def test_topic_filters(spark, flt, topic, hit):
    df = spark.createDataFrame([(topic,)], "topic string")
    assert (df.where(df.topic.rlike(topic_filter_regex(flt))).count() == 1) == hit


def test_sequence_steps(spark):
    # Made-up device messages: sequences 0, 1, 1, 4, 0 in publish order.
    seqs = [0, 1, 1, 4, 0]
    rows = [("d1", "test/d1", json.dumps({"message": "m", "sequence": s}) if i != 2 else '{"sequence": 1}',
             at(i), at(i)) for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, ENV)
    got = sorted((r.kind, r.prev_seq, r.next_seq, r.missing) for r in messaging.sequence_gaps(df).collect())
    assert got == [("gap", 1, 4, 2), ("repeat", 1, 1, 0), ("restart", 4, 0, 0)]


def test_sequence_steps_cross_day_boundaries(spark):
    rows = [("d1", "t", json.dumps({"sequence": s}), T0 + dt.timedelta(seconds=50 * i), at(0)) for i, s in
            enumerate([0, 1, 2, 5, 6])]
    df = spark.createDataFrame(rows, ENV)
    got = [(r.kind, r.prev_seq, r.next_seq) for r in messaging.sequence_gaps(df).collect()]
    assert got == [("gap", 2, 5)]


def test_dedupe_keeps_first_arrival(spark):
    rows = [("d", "t", "p", at(0), at(50)), ("d", "t", "p", at(0), at(10)), ("d", "t", None, at(0), at(5)),
            ("d", "t", None, at(0), at(7)), ("d", "t", "p", at(1), at(60))]
    got = sorted(((r.payload, r.ts, r.received_at) for r in
                  messaging.dedupe_deliveries(spark.createDataFrame(rows, ENV)).collect()), key=repr)
    assert got == sorted([("p", at(0), at(10)), (None, at(0), at(5)), ("p", at(1), at(60))], key=repr)


def test_latest_per_device_matches_direct_rank(spark):
    rows = [("hot", "t", str(i), at(i // 3), at(i)) for i in range(500)] + [("cold", "t", "x", at(1), at(2))]
    df = spark.createDataFrame(rows, ENV)
    got = messaging.latest_per_device(df, 90, salts=7).collect()
    hot = sorted((r.rank, r.payload) for r in got if r.device == "hot")
    assert [r for r, _ in hot] == list(range(1, 91))
    want = sorted(rows[:500], key=lambda r: (r[3], r[4]), reverse=True)[:90]
    assert [p for _, p in hot] == [r[2] for r in want]
    assert [(r.rank, r.payload) for r in got if r.device == "cold"] == [(1, "x")]


def test_registry_fold(spark):
    rows = [(1, "a", "create", at(1)), (2, "b", "create", at(2)), (3, None, "delete_all", at(3)),
            (4, "c", "create", at(4)), (5, "c", "create", at(5)), (6, "d", "create", at(6)), (7, "d", "delete", at(7)),
            (8, "e", "delete", at(8)), (9, None, "create", at(9)), (10, "f", "rename", at(10))]
    df = spark.createDataFrame([(*r, "sensor", "1.2.3.4") for r in rows],
                               "change_id long, device string, op string, ts timestamp, thing_type string, ip string")
    got = {r.device: r.created_change_id for r in messaging.device_registry(df).collect()}
    assert got == {"c": 5}


def test_delivery_fallback_rules(spark):
    rows = [(1, 1, "custom", 40051), (2, 1, "template", 1), (3, 1, "template", None), (4, 1, "custom", 1),
            (5, 1, "custom", None), (6, 1, "template", 0)]
    df = spark.createDataFrame([(i, m, n, "r", c, e, at(i)) for i, (m, n, c, e) in enumerate(rows)] +
                               [(99, 2, 2, "r", "custom", 0, at(99))],
                               "attempt_id long, message_id long, attempt_no int, recipient string, channel string, "
                               "errcode int, attempted_at timestamp")
    got = {r.message_id: (r.fallback_channel, r.fallback_logged) for r in messaging.delivery_fallback(df).collect()}
    assert got == {1: ("template", False), 2: ("custom", True), 3: ("custom", False)}


def test_publish_payload_matches_client_encoding(spark, sf0001):
    # Made-up texts with quotes, backslashes, control characters, accents and emoji.
    texts = ['ok', 'say "hi"', 'back\\slash', 'tab\tnew\nline\r', '温度正常', 'é', '状态良好 ✓', '😀 x', '\x01\x7f']
    rows = [("d1", "test/d1", json.dumps({"message": t, "sequence": i}), at(i), at(i)) for i, t in enumerate(texts)]
    rows += [("d1", "test/d1", json.dumps({"message": 5}), at(50), at(50)), ("d1", "test/d1", "[]", at(51), at(51))]
    out = messaging.publish_messages(spark.createDataFrame(rows, ENV), "relay").collect()
    assert [r.payload for r in sorted(out, key=lambda r: r.ts)] == [json.dumps({"msg": t}) for t in texts]
    assert {r.topic for r in out} == {"relay/d1"}
    real = jobs.publish_messages(spark, sf0001).collect()
    msgs = spark.read.parquet(f"{sf0001}/device_messages.parquet").collect()
    want = []
    for m in msgs:
        try:
            doc = json.loads(m.payload) if m.payload is not None else None
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("message"), str):
            want.append(json.dumps({"msg": doc["message"]}))
    assert sorted(r.payload for r in real) == sorted(want)


# Made-up server log lines in both prefixes, with an error, its traceback and a timing line.
LOG_LINES = [
    "[2019-08-04 09:02:01,123] [django.request.middlewares.process_view:41] INFO: 请求: /api/a/?user=x, method: GET, 执行时间: 9.5e-05, 进程信息: web-1-42",
    "[2019-08-04 09:02:02,000] [middlewares.process_view:45] ERROR: 请求: /api/b/, method: POST, 执行时间: 0.25, 进程信息: web-1-42, 出现错误: bad, input",
    "Traceback (most recent call last):",
    '  File "x.py", line 1, in f',
    "ValueError: bad input",
    "INFO:root:request during: 0.002",
    "",
    "WARNING: something",
]


def test_log_parsing_and_traces(spark):
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(LOG_LINES)], "log_file string, line_no long, value string")
    rows = {r.line_no: r for r in logs.parse_request_logs(df).collect()}
    assert set(rows) == {1, 2, 6}
    a, b, c = rows[1], rows[2], rows[6]
    assert (a.url, a.path, a.method, a.duration, a.host, a.pid, a.error) == ("/api/a/?user=x", "/api/a/", "GET", 9.5e-05, "web-1", 42, None)
    assert a.ts == dt.datetime(2019, 8, 4, 9, 2, 1, 123000)
    assert (b.level, b.error) == ("ERROR", "bad, input")
    assert (c.level, c.duration, c.path) == ("INFO", 0.002, None)
    traces = logs.request_error_traces(df).collect()
    assert len(traces) == 1
    t = traces[0]
    assert (t.line_no, t.traceback_lines, t.exception) == (2, 3, "ValueError")
    assert t.traceback == "\n".join(LOG_LINES[2:5])


def test_traces_follow_runs_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(logs, "LINE_CHUNK", 2)
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(LOG_LINES)], "log_file string, line_no long, value string")
    t = logs.request_error_traces(df).collect()[0]
    assert t.traceback_lines == 3


def test_timezone_uses_real_offset(spark):
    df = spark.createDataFrame([
        ("f", 1, "[2019-08-01 12:00:00,000] x"),
        ("f", 2, "[2019-11-03 01:30:00,000] x"),
        ("f", 3, "[2019-03-10 02:30:00,000] x"),
        ("f", 4, "no stamp"),
    ], "log_file string, line_no long, value string")
    got = {r.line_no: r.utc_time for r in logs.normalize_log_timezones(df, "America/Ensenada").collect()}
    assert got == {1: dt.datetime(2019, 8, 1, 19, 0), 2: dt.datetime(2019, 11, 3, 8, 30), 3: dt.datetime(2019, 3, 10, 10, 30)}


def test_ipv4(spark):
    from tablekit.functions.network import ipv4_to_long, is_ipv4

    df = spark.createDataFrame([("0.0.0.0",), ("255.255.255.255",), ("256.0.0.1",), ("1.2.3",), (" 1.2.3.4",),
                                ("01.2.3.4",), ("::1",), ("10.0.0.1",)], "ip string")
    got = {r.ip: (r.n, r.v) for r in df.select("ip", ipv4_to_long(df.ip).alias("n"), is_ipv4(df.ip).alias("v")).collect()}
    assert got["0.0.0.0"] == (0, True)
    assert got["255.255.255.255"] == (4294967295, True)
    assert got["10.0.0.1"] == (167772161, True)
    assert all(not got[k][1] and got[k][0] is None for k in ["256.0.0.1", "1.2.3", " 1.2.3.4", "01.2.3.4", "::1"])
