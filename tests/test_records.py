"""Record jobs on small hand-made tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tablekit.functions import codes
from tablekit.operators import history, imports, listing, records
from tablekit.plans import records as jobs
from tablekit.sources import exports

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture()
def people(spark):
    # Made-up employees and departments.
    emp = spark.createDataFrame([
        (1, "Li Wei", 3), (2, "Ann", 3), (3, "Bob", None), (4, "a%b_c", 9), (5, "ALICE", 1),
    ], "id long, name string, department_id long")
    dept = spark.createDataFrame([(1, "Engineering"), (3, "Sales")], "id long, name string")
    return emp, dept


def test_search_spans_employee_and_department(spark, people):
    emp, dept = people
    rows = listing.lookup_parent(emp, dept, "department_id", alias="department")
    def got(q):
        return sorted(r.id for r in listing.search_text(rows, q, ["name", "department"]).collect())

    assert got("li  engineering") == [5]
    assert got("LI") == [1, 5]
    assert got("%b_") == [4]
    assert got("_") == [4]
    assert got("   ") == [1, 2, 3, 4, 5]
    assert got("sales ann") == [2]


def test_lookup_keeps_rows_without_parent(spark, people):
    emp, dept = people
    got = {r.id: r.department for r in listing.lookup_parent(emp, dept, "department_id", alias="department").collect()}
    assert got == {1: "Sales", 2: "Sales", 3: None, 4: None, 5: "Engineering"}


def test_recent_presets_have_no_upper_bound(spark):
    df = spark.createDataFrame([
        (1, dt.date(2024, 12, 31)), (2, dt.date(2024, 12, 30)), (3, dt.date(2030, 1, 1)), (4, dt.date(2024, 12, 2)),
    ], "id long, birthday date")
    got = sorted((r.preset, r.id) for r in listing.recent_by_presets(df, "birthday", dt.date(2025, 1, 1)).collect())
    assert got == [("0", 1), ("0", 3), ("1", 1), ("1", 2), ("1", 3), ("2", 1), ("2", 2), ("2", 3), ("2", 4)]


def test_date_bounds_are_half_open(spark):
    df = spark.createDataFrame([
        (1, dt.datetime(2024, 3, 1, tzinfo=UTC)), (2, dt.datetime(2024, 4, 1, tzinfo=UTC)),
        (3, dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC)),
    ], "id long, create_time timestamp")
    assert sorted(r.id for r in listing.filter_date_parts(df, "create_time", 2024, 3).collect()) == [1, 3]
    assert [r.id for r in listing.filter_date_parts(df, "create_time", 2024, 3, 31).collect()] == [3]


def test_pages_are_total_and_numbered(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 22)], "id long, v long")
    page3 = listing.paginate(df, 3, 10, order=["-v", "-id"]).collect()
    assert [r.position for r in page3] == [21]
    page1 = listing.paginate(df, 1, 10, order=["-v", "-id"]).collect()
    assert [r.id for r in page1] == [20, 17, 14, 11, 8, 5, 2, 19, 16, 13]
    assert listing.paginate(df, 4, 10).count() == 0
    after = listing.page_after(df, "id", 15, limit=3).collect()
    assert [r.id for r in after] == [16, 17, 18]


def test_validation_rules(spark):
    df = spark.createDataFrame([
        (1, " ", "1" * 19, "", 3, None, None, None),
        (2, "x" * 129, None, "123456789012", 0, dt.date(2000, 1, 1), 1, 1),
        (2, "ok", None, "1", 1, dt.date(2000, 1, 1), 1, 1),
        (3, "好" * 128, "1" * 18, "1" * 11, 2, dt.date(2000, 1, 1), 1, 1),
    ], "id long, name string, id_card string, phone string, gender int, birthday date, department_id long, title_id long")
    got = sorted(tuple(r) for r in records.validate_rows(df, records.employee_rules()).collect())
    assert got == sorted([
        (1, "name", "required"), (1, "id_card", "max_length"), (1, "phone", "required"), (1, "gender", "choices"),
        (1, "birthday", "required"), (1, "department_id", "required"), (1, "title_id", "required"),
        (2, "name", "max_length"), (2, "phone", "max_length"), (2, "id", "unique"),
    ])


def test_delete_set_null_keeps_children(spark, people):
    emp, dept = people
    new_dept, new_emp = records.delete_set_null(dept, emp, "department_id", [3, 7])
    assert [r.id for r in new_dept.collect()] == [1]
    assert {r.id: r.department_id for r in new_emp.collect()} == {1: None, 2: None, 3: None, 4: 9, 5: 1}


def test_copy_resets_to_defaults(spark):
    emp = spark.createDataFrame([
        (7, "Zed", 2, "x1", "555", dt.date(1990, 1, 1), 3, 5, False, "10:00:00.000000",
         dt.datetime(2020, 1, 1, tzinfo=UTC), dt.datetime(2020, 1, 1, tzinfo=UTC)),
    ], "id long, name string, gender int, id_card string, phone string, birthday date, department_id long, "
       "title_id long, enable boolean, time string, create_time timestamp, update_time timestamp")
    copies = records.copy_rows(emp, ~F.col("enable"), records.EMPLOYEE_COPY_COLUMNS, records.EMPLOYEE, NOW).collect()
    assert len(copies) == 1
    c = copies[0]
    assert c.id > 7 and c.copied_from == 7
    assert (c.name, c.id_card, c.phone, c.birthday, c.department_id) == ("Zed", "x1", "555", dt.date(1990, 1, 1), 3)
    assert (c.gender, c.title_id, c.enable, c.time) == (0, None, True, "00:00:00.000000")
    assert c.create_time == c.update_time


def test_bulk_update_can_assign_null(spark, people):
    emp, _ = people
    spec = records.TableSpec(key="id", columns=("id", "name", "department_id"))
    out = records.bulk_update(emp, F.col("id") == 1, {"department_id": F.lit(None)}, spec, NOW)
    assert {r.id: r.department_id for r in out.collect()}[1] is None
    assert {r.id: r.department_id for r in out.collect()}[2] == 3


def test_codes_last_label_wins_and_labels_map_back(spark):
    # Weekday codes with repeated values, declared in this order.
    days = [(1, "Monday"), (2, "Tuesday"), (1, "Wednesday"), (2, "Thursday"), (2, "Friday")]
    table = {r.code: r.label for r in codes.code_table(spark, days).collect()}
    assert table == {1: "Wednesday", 2: "Friday"}
    back = {r.label: r.code for r in codes.label_table(spark, days).collect()}
    assert back == {"Monday": 1, "Tuesday": 2, "Wednesday": 1, "Thursday": 2, "Friday": 2}
    df = spark.createDataFrame([(1,), (5,)], "v int")
    got = {r.v: (r.label, r.known) for r in codes.decode(df, "v", codes.code_table(spark, days)).collect()}
    assert got == {1: ("Wednesday", True), 5: (None, False)}


IMPORT_SCHEMA = "batch_id long, row_no int, id string, name string, money string, type string, create_date string"
LEDGER_SCHEMA = "id long, name string, money decimal(9,2), type int, create_date timestamp"


@pytest.fixture()
def ledger(spark):
    return spark.createDataFrame([
        (1, "rent", Decimal("100.00"), 1, dt.datetime(2024, 1, 1, tzinfo=UTC)),
        (2, "pay", Decimal("50.50"), 0, dt.datetime(2024, 1, 2, tzinfo=UTC)),
    ], LEDGER_SCHEMA)


def test_import_preview_labels_rows(spark, ledger):
    # Made-up import rows, several of them deliberately malformed.
    rows = spark.createDataFrame([
        (1, 1, " 1 ", "rent", " 100.0", "1", "x"),
        (1, 2, "2", "salary", "50.5", "1", "x"),
        (1, 3, "", "new", "1.00", "0", "x"),
        (1, 4, "12a", "bad", "12.345", "2", "x"),
        (2, 1, "7", "dup", "1", "0", "x"),
        (2, 2, "07", " ", "1,200.00", "", "x"),
    ], IMPORT_SCHEMA)
    got = {(r.batch_id, r.row_no): (r.id, r.action, list(r.changed), list(r.errors))
           for r in imports.import_preview(ledger, rows).collect()}
    assert got[(1, 1)] == (1, "update", [], [])
    assert got[(1, 2)] == (2, "update", ["name", "type"], [])
    assert got[(1, 3)] == (None, "new", [], [])
    assert got[(1, 4)] == (None, "error", [], ["id", "money", "type"])
    assert got[(2, 1)] == (7, "error", [], ["duplicate_id"])
    assert got[(2, 2)] == (7, "error", [], ["money", "type", "name", "duplicate_id"])


def test_import_upsert_matches_sequential_application(spark, ledger):
    rows = spark.createDataFrame([
        (1, 1, "1", "rent2", "101", "1", "x"),
        (1, 2, "", "fresh", "3.5", "0", "x"),
        (2, 1, "1", "rent3", "102", "1", "x"),
        (2, 2, "9", "unknown id", "4", "1", "x"),
        (3, 1, "2", "rejected", "abc", "1", "x"),
        (3, 2, "2", "rejected too", "1", "1", "x"),
    ], IMPORT_SCHEMA)
    out = {r.id: r for r in imports.import_upsert(ledger, rows, NOW).collect()}
    naive = NOW.replace(tzinfo=None)
    assert out[1].name == "rent3" and out[1].money == Decimal("102.00") and out[1].create_date == naive
    assert out[2].name == "pay" and out[2].create_date == dt.datetime(2024, 1, 2)
    assert out[9].name == "unknown id"
    fresh = [r for r in out.values() if r.name == "fresh"]
    assert len(fresh) == 1 and fresh[0].id > 9
    assert len(out) == 4
    report = {(r.batch_id, r.row_no) for r in imports.rejected_batches(rows).collect()}
    assert report == {(3, 1), (3, 2)}


def test_import_upsert_job_resumes_and_reruns_unchanged(spark, sf0001):
    first = sorted(map(tuple, jobs.import_upsert(spark, sf0001).collect()), key=repr)
    again = sorted(map(tuple, jobs.import_upsert(spark, sf0001).collect()), key=repr)
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def _import_job(spark, root, ledger, rows):
    """Write the tables (the ledger only if given) and run the job: name -> (id, money)."""
    if ledger is not None:
        ledger.write.mode("overwrite").parquet(f"{root}/ledger.parquet")
    spark.createDataFrame(rows, IMPORT_SCHEMA).write.mode("overwrite").parquet(f"{root}/ledger_import.parquet")
    found = jobs.import_upsert(spark, str(root)).collect()
    assert len(found) == len({r.id for r in found})
    return {r.name: (r.id, r.money) for r in found}


def test_an_id_given_out_earlier_is_safe_from_later_batches(spark, tmp_path, ledger):
    # Made-up import rows.
    rows = [(1, 1, "", "first without id", "1", "0", "x"), (1, 2, "", "second without id", "2", "0", "x")]
    before = _import_job(spark, tmp_path, ledger, rows)
    taken = before["first without id"][0]
    rows += [(2, 1, str(taken), "names that id", "3", "1", "x"), (2, 2, "", "third without id", "4", "0", "x")]
    after = _import_job(spark, tmp_path, None, rows)
    assert after["names that id"] == (taken, Decimal("3.00"))
    assert after["first without id"][0] > taken and after["first without id"][1] == Decimal("1.00")
    assert after["second without id"] == before["second without id"]
    assert len(after) == len(before) + 2


def test_a_changed_ledger_is_imported_into_anew(spark, tmp_path, ledger):
    rows = [(1, 1, "1", "rent2", "101", "1", "x")]
    assert "pay" in _import_job(spark, tmp_path, ledger, rows)
    changed = ledger.withColumn("name", F.when(F.col("id") == 2, "renamed").otherwise(F.col("name")))
    after = _import_job(spark, tmp_path, changed, rows)
    assert set(after) == {"rent2", "renamed"}


def test_export_round_trip_with_awkward_names(spark, tmp_path, ledger):
    # Made-up names holding separators, quotes, line breaks and padding.
    odd = spark.createDataFrame([
        (3, 'a, "b"', Decimal("-0.10"), 1, dt.datetime(2024, 5, 6, 7, 8, 9, 123456, tzinfo=UTC)),
        (4, " pad\nnext ", Decimal("1234567.89"), 0, dt.datetime(2024, 5, 6, tzinfo=UTC)),
        (5, "", Decimal("0.00"), 0, dt.datetime(2024, 5, 6, tzinfo=UTC)),
    ], LEDGER_SCHEMA)
    src = ledger.unionByName(odd).select("id", "name", "type", "money", "create_date")
    exports.export_csv(src, str(tmp_path / "csv"))
    exports.export_json(src, str(tmp_path / "json"))
    schema = "id bigint, name string, type int, money decimal(9,2), create_date timestamp"
    back = exports.read_csv_export(spark, str(tmp_path / "csv"), schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    text = "".join(p.read_text() for p in (tmp_path / "csv").glob("*.csv"))
    assert "-0.10" in text and "2024-05-06T07:08:09.123456Z" in text
    jback = exports.read_json_export(spark, str(tmp_path / "json"), schema)
    assert sorted(map(tuple, jback.collect())) == sorted(map(tuple, src.collect()))


def test_history_against_pandas(spark, sf0001):
    revs = spark.read.parquet(f"{sf0001}/employee_revisions.parquet")
    pdf = revs.toPandas().drop_duplicates().sort_values(["id", "ts", "revision_id"])
    last = pdf.groupby("id").tail(1)
    want = set(last[last.deleted].id)
    got = {r.id for r in history.deleted_records(revs.distinct(), ["name"]).collect()}
    assert got == want
    hist = history.revision_history(revs).toPandas()
    assert len(hist) == len(pdf)
    assert (hist.groupby("id").version.max() == hist.groupby("id").versions.max()).all()


def test_states_at_many_instants_equal_single_reverts(spark, odd):
    revs = spark.read.parquet(f"{odd}/employee_revisions.parquet")
    seen = [r.ts for r in revs.select("ts").distinct().orderBy("ts").collect()]
    second = dt.timedelta(seconds=1)
    instants = [seen[0] - second, seen[0], seen[len(seen) // 2], seen[len(seen) // 2] - second, seen[-1] + 900 * 86400 * second]
    ids = revs.select("id").distinct()
    asked = ids.select("id", F.explode(F.array(*map(F.lit, instants))).alias("at")).union(
        ids.select("id", F.lit(None).cast("timestamp"))).union(spark.createDataFrame([(-5, seen[0])], "id long, at timestamp"))
    found = history.states_at(revs, asked.union(asked)).collect()
    for instant in instants:
        want = sorted(map(str, history.revert_as_of(revs, instant).where("id is not null").collect()))
        rows = [r.asDict() for r in found if r.at == instant]
        assert sorted(str(Row(**{k: v for k, v in r.items() if k != "at"})) for r in rows) == want
    assert {r.at for r in found} <= set(instants)
    assert history.states_at(revs.limit(0), asked).collect() == []


def _sequential_upsert(ledger_rows, import_rows, now):
    """Apply import batches one at a time, in order, with the preview rules."""
    import re

    def strip(v):
        return None if v is None else re.sub(r"^[ \t\r\n\v\f]+|[ \t\r\n\v\f]+$", "", v)

    state = {r["id"]: (r["name"], r["money"], r["type"]) for r in ledger_rows}
    fresh = []
    batches = {}
    for r in import_rows:
        batches.setdefault(r["batch_id"], []).append(r)
    for batch_id in sorted(batches):
        parsed, bad = [], False
        for r in batches[batch_id]:
            i, m, t = strip(r["id"]), strip(r["money"]), strip(r["type"])
            blank = i is None or i == ""
            pid = int(i) if not blank and re.fullmatch(r"[+-]?[0-9]+", i) else None
            ok_money = m is not None and re.fullmatch(r"[+-]?[0-9]{1,7}(\.[0-9]{1,2})?", m)
            name = r["name"]
            ok_name = name is not None and re.search(r"[^ ]", name) and len(name) <= 128
            if (not blank and pid is None) or not ok_money or t not in ("0", "1") or not ok_name:
                bad = True
            parsed.append((pid, blank, name, Decimal(m).quantize(Decimal("0.01")) if ok_money else None,
                           int(t) if t in ("0", "1") else None))
        ids = [p[0] for p in parsed if p[0] is not None]
        if bad or len(ids) != len(set(ids)):
            continue
        for pid, blank, name, money, typ in parsed:
            if blank:
                fresh.append((name, money, typ))
            else:
                state[pid] = (name, money, typ)
    return state, fresh


def test_import_upsert_equals_batch_by_batch(spark, sf001):
    ledger = spark.read.parquet(f"{sf001}/ledger.parquet")
    rows = spark.read.parquet(f"{sf001}/ledger_import.parquet")
    got = imports.import_upsert(ledger, rows, NOW).collect()
    state, fresh = _sequential_upsert([r.asDict() for r in ledger.collect()],
                                      [r.asDict() for r in rows.collect()], NOW)
    keyed = {r.id: (r.name, r.money, r.type) for r in got if r.id in state}
    assert keyed == state
    extra = sorted(((r.name, r.money, r.type) for r in got if r.id not in state), key=repr)
    assert extra == sorted(fresh, key=repr)
    assert min(r.id for r in got if r.id not in state) > max(state)
