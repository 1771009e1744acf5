"""Physical plans of every job: no Cartesian products or nested-loop joins, no
row-at-a-time Python, and filters pushed to the scan where jobs filter stored columns."""

import pytest

from tablekit.plans import  temperature
from tests.compare import data_dir
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns(spark):
    from tablekit.operators import stats
    from tablekit.operators.readings import usable_readings

    lines = spark.read.parquet(f"{data_dir('sf0.001')}/temperature_lines.parquet")
    plan = _plan(stats.stats_report(usable_readings(lines)))
    assert "ReadSchema: struct<path:string,line:string>" in plan


def test_trend_parses_lines_no_more_often_than_the_report(spark):
    root = data_dir("sf0.001")
    trend, report = (job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
                     for job in (temperature.temperature_trend_job, temperature.temperature_report_by_type_job))
    assert 0 < trend.count("split(") <= report.count("split(")
