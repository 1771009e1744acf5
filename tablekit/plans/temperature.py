"""Temperature analytics: from landed measurement lines to the four-grain report and
its published cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import cells as kv
from tablekit.operators import stats
from tablekit.operators.readings import OK, parse_reading_lines, usable_readings
from tablekit.session import configure_session, job_dir
from tablekit.sources import landing
from tablekit.sources.delimited import delimited_fields
from tablekit.sources.storage import write_once, write_snapshot
from tablekit.sources.tables import read_table, table_path

LINES = "temperature_lines"
# Version stamped on cells a report publishes.
PUBLISH_TS = 1


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed measurement lines ``(path, line_no, line)`` of the input folder."""
    configure_session(spark)
    return read_table(spark, root, LINES).select("path", "line_no", "line")


def grains_from_readings(readings: DataFrame) -> DataFrame:
    return stats.rollup_grains(stats.partial_stats(readings))


def report_from_grains(grains: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The published report columns from rolled-up grains."""
    return grains.where(F.col("n") > 0).select(
        *by,
        "grain",
        "year",
        "area",
        "n",
        "max_value",
        "min_value",
        (F.col("max_value") - F.col("min_value")).alias("range_value"),
        (F.col("total") / F.col("n")).alias("avg_value"),
    )


def parse_reading_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line classified, with typed fields for the usable ones."""
    return parse_reading_lines(landed_lines(spark, root))


def temperature_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report, with its outputs published under the job folder.

    1. Every line is classified and written once, partitioned by status and year:
       ``classified/status=ok`` is the year-partitioned readings table, the other status
       partitions are the quarantine (path, line number, status).
    2. Statistics are aggregated from the readings table to (year, area) with map-side
       partial aggregation, rolled up to the four grains and written to ``grains``.
    3. The cells are published to the cell store ``cells`` as its first snapshot.

    A rerun finds every output in place and changes nothing.
    """
    ws = job_dir(spark, "temperature_report", tables=[table_path(root, LINES)])
    return publish_report(parse_reading_lines(landed_lines(spark, root)), ws)


def publish_report(classified: DataFrame, ws: str) -> DataFrame:
    """Write classified lines, their statistics and cells under ``ws`` once; return the report."""
    spark = classified.sparkSession
    write_once(classified.hint("rebalance", "status", "year"), f"{ws}/classified", partition_by=["status", "year"])
    readings = spark.read.schema(classified.schema).parquet(f"{ws}/classified").where(F.col("status") == OK)
    write_once(grains_from_readings(readings), f"{ws}/grains")
    grains = spark.read.parquet(f"{ws}/grains")
    cells = kv.with_version(kv.stats_to_cells(grains), PUBLISH_TS)
    write_snapshot(cells, f"{ws}/cells", str(PUBLISH_TS))
    return report_from_grains(grains)


def report_from_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report, run from the text files under ``folder``.

    Files are read in parts, however large they are. The outputs are those of the report over
    a lines table. ``quarantine`` also holds the unusable lines with file, line number, status and text.
    """
    configure_session(spark)
    ws = job_dir(spark, "text_file_report", tables=[folder])
    lines = landing.scan_placed_lines(spark, folder).withColumn("text", F.col("line"))
    classified = parse_reading_lines(lines).withColumn("text", F.when(F.col("status") != OK, F.col("text")))
    report = publish_report(classified, ws)
    written = spark.read.schema(classified.schema).parquet(f"{ws}/classified")
    unusable = written.where(F.col("status") != OK).select("path", "part_start", "place", "status", "text")
    write_once(landing.number_lines(unusable, written).select("path", "line_no", "status", "text"), f"{ws}/quarantine")
    return report


def text_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable lines of the text files under ``folder``: path, line number, status and text."""
    report_from_text_files(spark, folder)
    return spark.read.parquet(f"{job_dir(spark, 'text_file_report', tables=[folder])}/quarantine")


def fields_from_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the headerless text files under ``folder`` as area, type and value."""
    configure_session(spark)
    return delimited_fields(landing.scan_text_lines(spark, folder), [("area", "string"), ("type", "string"), ("value", "int")])


def temperature_report_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    """The four-grain report of each measurement type."""
    readings = usable_readings(landed_lines(spark, root))
    partials = stats.partial_stats(readings, keys=("type", "year", "area"))
    return report_from_grains(stats.rollup_grains(partials, by=["type"]), by=["type"])


def temperature_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """How fast each area warms or cools per decade, by measurement type.

    Misread years and marker values such as 9999 are left out.
    """
    # As a filter, these ranges would be pushed below the parsing and repeat it for every bound.
    plausible = F.col("year").between(1000, 9999) & F.col("value").between(-1000, 1000)
    readings = usable_readings(landed_lines(spark, root))
    return stats.yearly_trend(readings.withColumn("value", F.when(plausible, F.col("value"))))


def quarantine(spark: SparkSession, report_dir: str) -> DataFrame:
    """Unusable lines recorded by a report run: path, line number and status."""
    classified = spark.read.parquet(f"{report_dir}/classified")
    return classified.where(F.col("status") != OK).select("path", "line_no", "status")


def temperature_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Unusable landed lines with the reason, as the report run records them."""
    temperature_report_job(spark, root)
    return quarantine(spark, job_dir(spark, "temperature_report", tables=[table_path(root, LINES)]))


def temperature_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """The report's statistics as text cells under one shared row-key space."""
    grains = grains_from_readings(usable_readings(landed_lines(spark, root)))
    return kv.stats_to_cells(grains)


def temperature_report_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """The table path: load the readings table once, compute four grains with truncated
    means, publish cells of the non-empty groups."""
    ws = job_dir(spark, "temperature_report_sql", table_path(root, LINES))
    table = landing.load_readings_table(landed_lines(spark, root), f"{ws}/readings")
    write_once(grains_from_readings(table), f"{ws}/grains")
    grains = spark.read.parquet(f"{ws}/grains")
    cells = kv.with_version(kv.stats_to_cells(grains), PUBLISH_TS)
    write_snapshot(cells, f"{ws}/cells", str(PUBLISH_TS))
    return grains.select(
        "grain",
        "year",
        "area",
        "n",
        "max_value",
        "min_value",
        (F.col("max_value") - F.col("min_value")).alias("range_value"),
        stats.trunc_div(F.col("total"), F.col("n")).alias("avg_trunc"),
    )


def load_readings_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the year-partitioned readings table if absent and return it."""
    ws = job_dir(spark, "load_readings_table", table_path(root, LINES))
    return landing.load_readings_table(landed_lines(spark, root), f"{ws}/readings")


def mean_floor_by_grain_job(spark: SparkSession, root: str) -> DataFrame:
    """Floored means per year, per area and per year and area."""
    return stats.mean_floor_by_grain(usable_readings(landed_lines(spark, root)))


def area_year_value_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Every usable value of each area and year as one sorted list."""
    readings = usable_readings(landed_lines(spark, root))
    return stats.value_lists(readings, keys=("area", "year"))


def limit_area_groups_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Area statistics of the first ``n`` areas in code-point order."""
    report = report_from_grains(
        grains_from_readings(usable_readings(landed_lines(spark, root)))
    ).where(F.col("grain") == "area")
    return stats.limit_groups(
        report.select("area", "n", "max_value", "min_value", "range_value", "avg_value"),
        ["area"],
        n,
    )


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated token counts over all landed lines."""
    return stats.word_count(landed_lines(spark, root))


def file_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with their names, line counts and sizes."""
    return landing.file_inventory(landed_lines(spark, root))


def land_matching_files_job(spark: SparkSession, root: str, pattern: str = "*.txt") -> DataFrame:
    """Land the lines of files matching ``pattern`` into a raw table, once."""
    ws = job_dir(spark, "land_matching_files", table_path(root, LINES), pattern)
    return landing.land_matching_files(landed_lines(spark, root), pattern, f"{ws}/raw")
