"""Readers, writers and the smaller operators on hand-made files and rows."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablekit.functions.timezones import convert_zone
from tablekit.operators import messaging, records, stats
from tablekit.operators.readings import parse_readings
from tablekit.plans import temperature
from tablekit.sources import delimited, documents, exports, landing
from tablekit.streaming import messages as msg_stream
from tablekit.streaming.common import configure_streaming, file_stream, run_until_caught_up

UTC = dt.timezone.utc


def _landed(tmp_path):
    # Made-up landed files, one with a blank and a malformed line.
    d = tmp_path / "01"
    d.mkdir()
    (d / "1880.txt").write_text("a,TMAX,12\na,TMIN,-19\nb,TMAX,23\n", encoding="utf-8")
    (d / "v2_1881.txt").write_text("a,TMAX,2\n\nc,T,x\n", encoding="utf-8")
    (d / "notes.txt").write_text("hello\n", encoding="utf-8")
    return d


def test_scan_delimited_nulls_bad_fields(spark, tmp_path):
    d = _landed(tmp_path)
    got = sorted(map(tuple, delimited.scan_delimited(
        spark, str(d / "v2_1881.txt"), "area string, type string, value int").collect()), key=repr)
    assert got == sorted([("a", "TMAX", 2), ("c", "T", None)], key=repr)


def test_scan_files_with_year(spark, tmp_path):
    d = _landed(tmp_path)
    rows = delimited.scan_files_with_year(spark, str(d)).collect()
    years = {r.path.rsplit("/", 1)[-1]: r.year for r in rows}
    assert years == {"1880.txt": 1880, "v2_1881.txt": 2, "notes.txt": None}
    assert sum(1 for r in rows if r.path.endswith("v2_1881.txt")) == 3


def test_file_listing(spark, tmp_path):
    d = _landed(tmp_path)
    got = {r.name: r.length for r in delimited.file_listing(spark, [str(tmp_path)], "*.txt").collect()}
    assert got == {p.name: p.stat().st_size for p in d.iterdir()}


def test_parse_readings_policies(spark):
    lines = spark.createDataFrame([("/x/1880.txt", 1, "a,T,1"), ("/x/1880.txt", 2, "bad")],
                                  "path string, line_no int, line string")
    assert parse_readings(lines, "drop").count() == 1
    assert parse_readings(lines, "null").where(F.col("value").isNull()).count() == 1
    with pytest.raises(PySparkException, match="unusable line /x/1880.txt:2"):
        parse_readings(lines, "fail").collect()


def test_stats_at_grain(spark):
    df = spark.createDataFrame([(1880, "a", 1), (1880, "b", 3), (1881, "a", 5)], "year int, area string, value int")
    overall = stats.stats_at_grain(df, "all").collect()
    assert [(r.n, r.max_value, r.min_value, r.avg_value) for r in overall] == [(3, 5, 1, 3.0)]
    by_area = {r.area: r.n for r in stats.stats_at_grain(df, "area").collect()}
    assert by_area == {"a": 2, "b": 1}


def test_json_documents_and_xml_export(spark, tmp_path):
    p = tmp_path / "sites.json"
    p.write_text("\n".join(json.dumps(d) for d in [{"name": "a", "url": "x"}, {"name": "b"}]), encoding="utf-8")
    got = sorted(map(tuple, documents.read_json_documents(spark, str(p), "name string, url string").collect()), key=repr)
    assert got == sorted([("a", "x"), ("b", None)], key=repr)
    ledger = spark.createDataFrame([(1, "a <b> & c", Decimal("-1.50"), 1, dt.datetime(2024, 1, 1, tzinfo=UTC))],
                                   "id long, name string, money decimal(9,2), type int, create_date timestamp")
    exports.export_table(ledger, str(tmp_path / "xml"), "xml")
    back = exports.read_xml_export(spark, str(tmp_path / "xml"),
                                   "id long, name string, money decimal(9,2), type int, create_date timestamp")
    assert list(map(tuple, back.collect())) == list(map(tuple, ledger.collect()))


def test_apply_per_row_edits(spark):
    spec = records.TableSpec(key="id", columns=("id", "name", "phone", "update_time"),
                             auto_now={"update_time": None})
    df = spark.createDataFrame([(1, "a", "1", dt.datetime(2020, 1, 1, tzinfo=UTC)),
                                (2, "b", "2", dt.datetime(2020, 1, 1, tzinfo=UTC))],
                               "id long, name string, phone string, update_time timestamp")
    edits = spark.createDataFrame([(1, "a2", None), (9, "ghost", "9")], "id long, name string, phone string")
    now = dt.datetime(2025, 1, 1, tzinfo=UTC)
    got = {r.id: tuple(r) for r in records.apply_edits(df, edits, ["name", "phone"], spec, now).collect()}
    assert got[1] == (1, "a2", None, dt.datetime(2025, 1, 1))
    assert got[2] == (2, "b", "2", dt.datetime(2020, 1, 1))
    assert len(got) == 2


def test_convert_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 8, 1, 12, 0),)], "t timestamp_ntz")
    got = df.select(convert_zone(F.col("t"), "America/Ensenada", "Asia/Shanghai").alias("x")).first().x
    assert got == dt.datetime(2019, 8, 2, 3, 0)


ENV = msg_stream.MESSAGE_SCHEMA


def test_keep_latest_stream_equals_batch(spark, sf001, tmp_path):
    configure_streaming(spark)
    msgs = spark.read.parquet(f"{sf001}/device_messages.parquet")
    land = tmp_path / "landing"
    sliced = msgs.withColumn("_p", F.pmod(F.xxhash64("received_at"), F.lit(4)))
    for p in range(4):
        sliced.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(str(land / f"p{p}"))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    stream = file_stream(spark, str(land) + "/*", ENV, max_files_per_trigger=1)
    run_until_caught_up(msg_stream.run_keep_latest(stream, store, ckpt, n=90))
    got = msg_stream.latest_snapshot(spark, store).select("device", "rank", "ts", "received_at")
    want = messaging.latest_per_device(msgs, 90).select("device", "rank", "ts", "received_at")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_write_once_keeps_the_first_table_and_never_nests(spark, tmp_path):
    from tablekit.sources.storage import snapshots, write_once, write_snapshot, write_tables_once

    target = str(tmp_path / "t")
    assert write_once(spark.range(5), target)
    assert not write_once(spark.range(7), target)
    assert spark.read.parquet(target).count() == 5
    assert [p.name for p in tmp_path.iterdir()] == ["t"]
    assert all(not p.is_dir() for p in (tmp_path / "t").iterdir())
    write_snapshot(spark.range(1), str(tmp_path / "s"), "0002")
    write_snapshot(spark.range(2), str(tmp_path / "s"), "0001")
    assert snapshots(spark, str(tmp_path / "s")) == ["0001", "0002"]
    assert write_tables_once({"a": spark.range(1), "b": spark.range(2)}, str(tmp_path / "pair"))
    assert not write_tables_once({"a": spark.range(3)}, str(tmp_path / "pair"))
    assert spark.read.parquet(str(tmp_path / "pair" / "b")).count() == 2


def test_lines_are_numbered_however_files_are_divided(spark, tmp_path):
    # Made-up files with all kinds of line ends, empty lines and lines longer than a part. Empty lines
    # follow a line feed, since one after a lone carriage return would belong to the same line end.
    rng = random.Random(4)
    want = {}
    for name in ("a 1880.txt", "b+1881.txt"):
        lines = [f"{rng.choice(['a,T,', 'bad', 'x' * 700, 'é,T,'])}{i}" for i in range(400)]
        lines[5:9] = [""] * 4
        ends = ["\n" if 4 <= i < 9 else rng.choice(["\n", "\r\n", "\r"]) for i in range(400)]
        (tmp_path / name).write_bytes("".join(map("".join, zip(lines, ends, strict=True))).encode())
        want |= {(name, i): line for i, line in enumerate(lines, 1)}
    (tmp_path / "empty.txt").write_text("")
    for size in ("256", "4096", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            placed = landing.scan_placed_lines(spark, str(tmp_path))
            found = landing.number_lines(placed, placed).collect()
            parts = placed.select("path", "part_start").distinct().count()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert parts > 20 if size == "256" else parts >= 2
        assert len(found) == len(want)
        assert {(r.path.split("/")[-1], r.line_no): r.line for r in found} == want


def test_quarantine_of_text_files_names_line_numbers(spark, tmp_path):
    # Made up for the test: good lines around unusable ones.
    (tmp_path / "1880.txt").write_text("a,T,1\nbad\n\na,T,x\na,T,2\n")
    (tmp_path / "none.txt").write_text("a,T,1\n")
    found = temperature.text_file_quarantine(spark, str(tmp_path)).collect()
    assert sorted((r.path.split("/")[-1], r.line_no, r.status, r.text) for r in found) == [
        ("1880.txt", 2, "field_count", "bad"), ("1880.txt", 3, "field_count", ""),
        ("1880.txt", 4, "bad_value", "a,T,x"), ("none.txt", 1, "no_year", "a,T,1")]
