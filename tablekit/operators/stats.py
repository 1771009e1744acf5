"""Grouped statistics of readings: max, min, mean and range at four grains.

The four grains (overall, year, area, year and area) come from one scan and one
shuffle: the data is aggregated to the finest grain with map-side partial
aggregation, and the coarser grains are rolled up from that much smaller result.
Statistics are fixed-size state (count, sum, max, min), so a hot area costs no more
than any other and no list of values is ever gathered to compute a statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = ("all", "year", "area", "year_area")


def partial_stats(readings: DataFrame, keys=("year", "area"), value: str = "value") -> DataFrame:
    """Per finest-grain group: n (non-null values), sum, max and min of the value.

    Rows with a null value keep their group, with n = 0 and null statistics.
    """
    v = F.col(value).cast("long")
    return readings.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.sum(v).alias("total"),
        F.max(v).alias("max_value"),
        F.min(v).alias("min_value"),
    )


def rollup_grains(partials: DataFrame, keys=("year", "area"), by: Sequence[str] = ()) -> DataFrame:
    """Merge finest-grain partial statistics into the four grains.

    ``grain`` is ``all``, ``year``, ``area`` or ``year_area``; keys a grain lacks are null.
    The columns ``by`` split every grain.
    """
    year, area = keys
    grains = [[*by, year, area], [*by, year], [*by, area], [*by]]
    cubed = partials.groupingSets(grains, *by, year, area).agg(
        F.grouping_id().alias("_gid"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
    )
    # grouping_id bits: year is the high bit, area the low bit; a set bit means rolled up.
    grain = (
        F.when(F.col("_gid") == 0, "year_area")
        .when(F.col("_gid") == 1, "year")
        .when(F.col("_gid") == 2, "area")
        .otherwise("all")
    )
    return cubed.select(
        *by,
        grain.alias("grain"),
        F.col(year).cast("int").alias("year"),
        F.col(area).alias("area"),
        "n",
        "total",
        "max_value",
        "min_value",
    )


def _with_measures(grains: DataFrame) -> DataFrame:
    return grains.withColumn(
        "range_value", F.col("max_value") - F.col("min_value")
    )


def stats_report(readings: DataFrame, value: str = "value") -> DataFrame:
    """The four-grain report over readings ``(year, area, value)``.

    Columns: grain, year, area, n, max_value, min_value, range_value, avg_value (the
    mean as a double). The overall row exists only when there is at least one reading.
    """
    grains = _with_measures(rollup_grains(partial_stats(readings, value=value)))
    return grains.where(F.col("n") > 0).select(
        "grain",
        "year",
        "area",
        "n",
        "max_value",
        "min_value",
        "range_value",
        (F.col("total") / F.col("n")).alias("avg_value"),
    )


def yearly_trend(readings: DataFrame, keys=("area", "type")) -> DataFrame:
    """Per group the slope of the least-squares line through its yearly means, per decade.

    Every year weighs the same, and years without a value are left out. The slope is null for a
    single year, and 0 below 1e-9.
    """
    means = readings.groupBy(*keys, "year").agg(F.avg("value").alias("mean")).where(F.col("mean").isNotNull())
    slope = F.regr_slope(F.col("mean"), F.col("year")) * 10
    fitted = means.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), slope.alias("slope"),
    )
    trend = F.when(F.col("years") > 1, F.when(F.abs("slope") < 1e-9, 0.0).otherwise(F.col("slope")))
    return fitted.select(*keys, "years", "first_year", "last_year", trend.alias("trend"))


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero, on exact long arithmetic."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def trunc_div(total: Column, n: Column) -> Column:
    """Exact integer mean truncated toward zero (-3.5 gives -3); null when n = 0."""
    return F.when(n > 0, int_div(total, n))


def floor_div(total: Column, n: Column) -> Column:
    """Exact integer mean floored toward minus infinity (-3.5 gives -4, 3.5 gives 3)."""
    return F.when(n > 0, int_div(total - F.pmod(total, n), n))


def mean_floor_by_grain(readings: DataFrame, value: str = "value") -> DataFrame:
    """Floored integer means per year, per area and per year and area (no overall row)."""
    grains = rollup_grains(partial_stats(readings, value=value))
    return grains.where((F.col("grain") != "all") & (F.col("n") > 0)).select(
        "grain", "year", "area", "n", floor_div(F.col("total"), F.col("n")).alias("mean_floor")
    )


def value_lists(readings: DataFrame, keys=("area", "year"), value: str = "value") -> DataFrame:
    """Every value of each group as one ascending list, repeats kept.

    Values are first counted per (group, value) with map-side combining, so the shuffle
    and the aggregation state grow with the number of distinct values of a group, not
    with its row count; only the final list is expanded to full length.
    """
    counted = readings.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    pairs = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_c").alias("c")))).alias("_p")
    )
    expanded = F.flatten(F.transform("_p", lambda p: F.array_repeat(p["v"], p["c"].cast("int"))))
    return pairs.select(*keys, expanded.alias("values"))


def limit_groups(stats: DataFrame, keys, n: int = 100) -> DataFrame:
    """The first ``n`` groups in ascending key order (binary order of the text)."""
    return stats.orderBy(*keys).limit(n)


def word_count(lines: DataFrame, column: str = "line", sep: str = ",") -> DataFrame:
    """Count tokens split on a literal separator, exactly as split (no trim, no case folding)."""
    from tablekit.functions.parsing import split_fields

    tokens = lines.select(F.explode(split_fields(F.col(column), sep)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def stats_at_grain(readings: DataFrame, grain: str, value: str = "value") -> DataFrame:
    """The report at one grain: ``all`` (overall), ``year``, ``area`` or ``year_area``.
    Columns the grain lacks are dropped."""
    keys = {"all": [], "year": ["year"], "area": ["area"], "year_area": ["year", "area"]}[grain]
    rows = stats_report(readings, value).where(F.col("grain") == grain)
    return rows.select(*keys, "n", "max_value", "min_value", "range_value", "avg_value")
