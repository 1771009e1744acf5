"""The temperature report kept current as measurement files land.

Each micro-batch of landed lines is classified; unusable lines go to the quarantine
and usable readings are reduced to per-(year, area) partial statistics. The running
state is a snapshot of those partials: batch N's snapshot merges snapshot N-1 with the
batch, so a batch reads only the state, never the history. Report and cells are
rebuilt from the state after every batch. Every output is named by its batch id and
written once, so a batch re-run after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import cells as kv
from tablekit.operators import stats
from tablekit.operators.readings import OK, parse_reading_lines
from tablekit.sources.storage import snapshots, write_once, write_snapshot
from tablekit.streaming.common import batch_name, run_until_caught_up

LINE_SCHEMA = "path string, line_no int, line string"


def merge_partials(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine two tables of per-(year, area) partial statistics."""
    both = batch if state is None else state.unionByName(batch)
    return both.groupBy("year", "area").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"),
    )


def process_batch(out: str):
    """The ``foreachBatch`` step over a batch of landed lines."""

    def step(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        name = batch_name(batch_id)
        classified = parse_reading_lines(lines)
        write_once(
            classified.where(F.col("status") != OK).select("path", "line_no", "status"),
            f"{out}/quarantine/batch={name}",
        )
        partials = stats.partial_stats(classified.where(F.col("status") == OK))
        earlier = [s for s in snapshots(spark, f"{out}/state") if s < name]
        state = spark.read.parquet(f"{out}/state/snapshot={earlier[-1]}") if earlier else None
        path = write_snapshot(merge_partials(state, partials), f"{out}/state", name)
        grains = stats.rollup_grains(spark.read.parquet(path))
        write_snapshot(kv.with_version(kv.stats_to_cells(grains), batch_id + 1), f"{out}/cells", name)

    return step


def start(lines: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Start the incremental report over a stream of ``(path, line_no, line)`` rows.

    By default the query processes what has landed and stops (``availableNow``), for
    runs on a schedule or per uploaded file; with ``every`` (for example
    ``"10 minutes"``) it keeps running and checks for new files at that interval.
    """
    writer = (
        lines.select("path", "line_no", "line").writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch(out))
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run(lines: DataFrame, out: str, checkpoint: str) -> None:
    run_until_caught_up(start(lines, out, checkpoint))


def current_report(spark: SparkSession, out: str) -> DataFrame:
    """The report over everything processed so far."""
    from tablekit.plans.temperature import report_from_grains

    done = snapshots(spark, f"{out}/state")
    if not done:
        return spark.createDataFrame(
            [], "grain string, year int, area string, n bigint, max_value bigint, min_value bigint, "
                "range_value bigint, avg_value double"
        )
    grains = stats.rollup_grains(spark.read.parquet(f"{out}/state/snapshot={done[-1]}"))
    return report_from_grains(grains)
