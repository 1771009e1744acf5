"""Temperature jobs on small hand-made landed files."""

import pytest
from pyspark.sql import functions as F

from tablekit.functions.parsing import trimmed_int32, year_from_path
from tablekit.operators import cells as kv
from tablekit.operators import stats
from tablekit.operators.readings import parse_reading_lines, parse_table_lines, usable_readings
from tablekit.plans import temperature
from tablekit.sources import landing

LINES_SCHEMA = "path string, line_no int, line string"


def lines_df(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


# Made-up landed files and lines.
GOLDEN = {
    "/in/1880.txt": ["a,TMAX,12", "a,TMIN,-19", "b,TMAX,23"],
    "/in/1881.txt": ["a,TMAX,2", "b,TMIN,-30"],
}


def _grains(spark, files):
    return stats.rollup_grains(stats.partial_stats(usable_readings(lines_df(spark, files))))


def test_golden_cells(spark):
    cells = {(r.row_key, r.qualifier): r.value for r in kv.stats_to_cells(_grains(spark, GOLDEN)).collect()}
    want = {
        "all": (23, -30, -2, 53), "1880": (23, -19, 5, 42), "1881": (2, -30, -14, 32),
        "a": (12, -19, -1, 31), "b": (23, -30, -3, 53), "1880,a": (12, -19, -3, 31),
        "1880,b": (23, 23, 23, 0), "1881,a": (2, 2, 2, 0), "1881,b": (-30, -30, -30, 0),
    }
    assert len(cells) == 4 * len(want)
    for key, (mx, mn, avg, sub) in want.items():
        assert cells[(key, "max")] == str(mx)
        assert cells[(key, "min")] == str(mn)
        assert cells[(key, "avg")] == str(avg)
        assert cells[(key, "sub")] == str(sub)


def test_golden_floored_means(spark):
    got = {(r.grain, r.year, r.area): r.mean_floor
           for r in stats.mean_floor_by_grain(usable_readings(lines_df(spark, GOLDEN))).collect()}
    assert got[("area", None, "a")] == -2
    assert got[("area", None, "b")] == -4
    assert got[("year_area", 1880, "a")] == -4
    assert got[("year", 1881, None)] == -14
    assert ("all", None, None) not in got


def test_line_status_rules(spark):
    # Deliberately malformed lines, made up for the test.
    files = {
        "/in/01/1880.txt": ["", "b,T", "c,T,x", "d,T,4,5", "e,T, +17\r", "f,T,007", "g,T,2147483648",
                            "h,T,-2147483648", "i,T,1.5"],
        "/in/01/v2_1880.txt": ["a,T,1"],
        "/in/01/t 1880.txt": ["a,T,1"],
        "/in/01/notes.txt": ["a,T,1"],
    }
    rows = {(r.path, r.line_no): r for r in parse_reading_lines(lines_df(spark, files)).collect()}
    def status(p, n):
        return rows[(p, n)].status

    assert [status("/in/01/1880.txt", i) for i in range(1, 10)] == [
        "field_count", "field_count", "bad_value", "field_count", "ok", "ok", "bad_value", "ok", "bad_value"]
    assert rows[("/in/01/1880.txt", 5)].value == 17
    assert rows[("/in/01/1880.txt", 6)].value == 7
    assert rows[("/in/01/v2_1880.txt", 1)].year == 2
    assert rows[("/in/01/t 1880.txt", 1)].year == 1880
    assert rows[("/in/01/notes.txt", 1)].status == "no_year"
    assert rows[("/in/01/notes.txt", 1)].area is None


def test_table_path_keeps_unparseable_fields_as_nulls(spark):
    files = {"/in/1880.txt": ["", "b,T", "c,T, 5", "d,T,4,5"], "/in/notes.txt": ["a,T,1"]}
    got = sorted(tuple(r) for r in parse_table_lines(lines_df(spark, files)).collect())
    assert got == [("", None, None, 1880), ("b", "T", None, 1880), ("c", "T", None, 1880), ("d", "T", 4, 1880)]


def test_range_does_not_overflow_and_colliding_keys(spark):
    files = {"/in/1880.txt": ["x,T,2147483647", "x,T,-5", "all,T,7", "1881,T,9"], "/in/1881.txt": ["x,T,1"]}
    report = {(r.grain, r.year, r.area): r for r in
              temperature.report_from_grains(_grains(spark, files)).collect()}
    assert report[("area", None, "x")].range_value == 2147483652
    cells = {(r.row_key, r.qualifier): r.value for r in kv.stats_to_cells(_grains(spark, files)).collect()}
    # The area named 'all' overrides the overall row; the area '1881' overrides the year.
    assert cells[("all", "max")] == "7"
    assert cells[("1881", "max")] == "9"


def test_cells_are_found_without_sorting_row_keys(spark):
    cells = kv.stats_to_cells(_grains(spark, GOLDEN))
    assert "SortAggregate" not in cells._jdf.queryExecution().executedPlan().toString()


def test_point_read_filters_the_stored_files(spark, tmp_path):
    rows = [("a", "stat", "max", "1", 1), ("a", "stat", "max", None, 2), ("a", "stat", "min", "0", 1),
            ("A", "stat", "max", "5", 1), (None, "stat", "max", "6", 1), ("b", "stat", "max", "7", 1)]
    spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, ts long").write.parquet(
        str(tmp_path / "store"))
    store = spark.read.parquet(str(tmp_path / "store"))
    found = kv.kv_get_rows(store, ["a", "b", "a", "none", "a ", None])
    assert {r.row_key: r.cells for r in found.collect()} == {
        "a": {"stat:max": None, "stat:min": "0"}, "b": {"stat:max": "7"}}
    assert "PushedFilters: [In(row_key" in found._jdf.queryExecution().executedPlan().toString()
    assert kv.kv_get_rows(store, []).count() == 0


def test_values_and_years_are_matched_once_where_lines_are_chosen_and_once_where_they_are_read(spark):
    plan = usable_readings(lines_df(spark, GOLDEN))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < sum(plan.count(f"{name}(") for name in ("regexp_extract", "regexp_replace", "RLIKE")) <= 4


# Made-up value fields: space around a whole 32-bit number is dropped, anything else makes the field unusable.
@pytest.mark.parametrize("field,value", [
    ("5", 5), (" \t+5\r\n", 5), ("\x0b-07\f", -7), ("2147483647", 2147483647), ("2147483648", None), ("", None),
    (" ", None), ("-", None), ("5 5", None), ("5.0", None), ("5\u00a0", None), ("5\u2028", None), ("5 \u0085", None),
    ("\u0665", None), (None, None),
])
def test_value_fields(spark, field, value):
    row = spark.createDataFrame([(field,)], "text string").select(trimmed_int32(F.col("text"))).first()
    assert row[0] == value


@pytest.mark.parametrize("path,year", [
    ("/in/1/t 1880 (2).txt", 1880), ("/in/1880/notes.txt", None), ("99999999999.txt", None), ("", None), (None, None),
])
def test_years_of_paths(spark, path, year):
    assert spark.createDataFrame([(path,)], "path string").select(year_from_path(F.col("path"))).first()[0] == year


def test_value_lists_keep_repeats(spark):
    files = {"/in/1880.txt": ["a,T,3", "a,T,-1", "a,T,3", "b,T,0"]}
    got = {(r.area, r.year): r["values"] for r in
           stats.value_lists(usable_readings(lines_df(spark, files))).collect()}
    assert got == {("a", 1880): [-1, 3, 3], ("b", 1880): [0]}


def test_word_count_counts_empty_tokens(spark):
    df = spark.createDataFrame([("my,friend",), ("",), (",,",), ("my,friend,TMAX,tmax",)], "line string")
    got = {r.token: r["count"] for r in stats.word_count(df).collect()}
    assert got == {"my": 2, "friend": 2, "": 4, "TMAX": 1, "tmax": 1}
    assert sum(got.values()) == 4 + 6


def test_report_job_is_idempotent_and_writes_outputs(spark, sf0001):
    first = sorted(map(tuple, temperature.temperature_report_job(spark, sf0001).collect()), key=repr)
    again = sorted(map(tuple, temperature.temperature_report_job(spark, sf0001).collect()), key=repr)
    assert first == again
    from tablekit.session import job_dir
    from tablekit.sources.tables import table_path

    ws = job_dir(spark, "temperature_report", tables=[table_path(sf0001, "temperature_lines")])
    quarantine = temperature.quarantine(spark, ws)
    assert quarantine.where(F.col("status") == "ok").count() == 0
    assert quarantine.count() > 0
    readings = spark.read.parquet(f"{ws}/classified/status=ok")
    assert "year" in readings.columns
    cells = spark.read.parquet(f"{ws}/cells/snapshot=1")
    n_cells = cells.count()
    assert n_cells > 0 and n_cells % 4 == 0
    assert cells.select("row_key").distinct().count() * 4 == n_cells


def test_flagship_plan_has_one_scan_and_no_python(spark, sf0001):
    grains = stats.rollup_grains(stats.partial_stats(
        usable_readings(spark.read.parquet(f"{sf0001}/temperature_lines.parquet"))))
    plan = grains._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan


def test_load_readings_table_leaves_existing_table(spark, tmp_path):
    target = str(tmp_path / "readings")
    first = landing.load_readings_table(lines_df(spark, {"/in/1880.txt": ["a,T,1"]}), target)
    assert first.count() == 1
    again = landing.load_readings_table(lines_df(spark, {"/in/1990.txt": ["b,T,2", "c,T,3"]}), target)
    assert [tuple(r) for r in again.collect()] == [("a", "T", 1, 1880)]


@pytest.mark.parametrize("pattern,names", [
    ("*.txt", {"1880.txt", "notes.txt", "t 1880.txt", "1880 (1).txt"}),
    ("1??0.txt", {"1880.txt"}),
    ("[tn]*", {"notes.txt", "t 1880.txt"}),
    ("*(1).txt", {"1880 (1).txt"}),
    ("*.TXT", set()),
])
def test_glob_patterns(spark, pattern, names):
    files = {f"/d/{n}": ["x"] for n in ["1880.txt", "notes.txt", "t 1880.txt", "1880 (1).txt", "a.csv"]}
    got = {r.source for r in landing.matching_lines(lines_df(spark, files), pattern).collect()}
    assert got == names


def test_read_text_lines_numbers_lines(spark, tmp_path):
    d = tmp_path / "landing 01"
    d.mkdir()
    (d / "t 1880.txt").write_text("a,T,1\n\nb,T,2\n", encoding="utf-8")
    rows = landing.read_text_lines(spark, str(d)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "a,T,1"), (2, ""), (3, "b,T,2")]
    assert rows[0].path.endswith("/landing 01/t 1880.txt")
