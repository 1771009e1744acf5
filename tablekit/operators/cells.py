"""Statistics published as versioned key-value cells.

A cell store is a table ``(row_key, family, qualifier, value, ts)`` with one row per
stored version of a cell. Writes produce a new store from the old one; readers of the
old store are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.stats import trunc_div

CELL = ["row_key", "family", "qualifier"]
STORE_COLUMNS = CELL + ["value", "ts"]
# Grain precedence when grains share a row key: the later grain wins.
GRAIN_ORDER = {"all": 0, "year": 1, "area": 2, "year_area": 3}
# Qualifiers of the family 'stat', in the order they are published.
STAT_QUALIFIERS = ("max", "min", "sub", "avg")


def stats_to_cells(grains: DataFrame, family: str = "stat") -> DataFrame:
    """Turn four-grain statistics ``(grain, year, area, n, total, max_value, min_value)``
    into text cells.

    Row keys are ``all``, the year, the area, or ``<year>,<area>``. Each group gives the
    cells max, min, sub (max minus min) and avg (exact mean truncated toward zero) as
    decimal text. When groups share a row key, every cell of that key comes from the
    later grain in the order overall, year, area, year and area. Groups with n = 0 give
    no cells.
    """
    row_key = (
        F.when(F.col("grain") == "all", F.lit("all"))
        .when(F.col("grain") == "year", F.col("year").cast("string"))
        .when(F.col("grain") == "area", F.col("area"))
        .otherwise(F.concat_ws(",", F.col("year").cast("string"), F.col("area")))
    )
    rank = F.coalesce(*[F.when(F.col("grain") == g, F.lit(r)) for g, r in GRAIN_ORDER.items()])
    keyed = grains.where(F.col("n") > 0).select(
        row_key.alias("row_key"),
        rank.alias("_rank"),
        F.col("max_value").alias("max"),
        F.col("min_value").alias("min"),
        trunc_div(F.col("total"), F.col("n")).alias("avg"),
    )
    # Numbers, unlike text and structs, are aggregated by hash: row keys needn't be sorted.
    winners = keyed.groupBy("row_key").agg(
        *[F.max_by(name, "_rank").alias(name) for name in ("max", "min", "avg")]
    ).withColumn("sub", F.col("max") - F.col("min"))
    entries = F.array(
        *[F.struct(F.lit(q).alias("qualifier"), F.col(q).cast("string").alias("value")) for q in STAT_QUALIFIERS]
    )
    return winners.select(
        "row_key", F.lit(family).alias("family"), F.inline(entries)
    ).select("row_key", "family", "qualifier", "value")


def with_version(cells: DataFrame, ts: int) -> DataFrame:
    """Stamp cells with a version timestamp, giving store rows."""
    return cells.select(*CELL, "value", F.lit(ts).cast("long").alias("ts"))


def kv_put(store: DataFrame, put: DataFrame, max_versions: int = 3) -> DataFrame:
    """Upsert cell versions into a store, keeping the newest ``max_versions`` per cell.

    Cells the put does not name survive unchanged; a put never deletes. A put version
    with the same ts as a stored version of that cell replaces it.
    """
    both = store.select(*STORE_COLUMNS, F.lit(0).alias("_src")).unionByName(
        put.select(*STORE_COLUMNS, F.lit(1).alias("_src"))
    )
    by_age = Window.partitionBy(*CELL).orderBy(F.col("ts").desc(), F.col("_src").desc())
    distinct_ts = both.withColumn("_prev_ts", F.lag("ts").over(by_age)).where(
        F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("ts"))
    )
    ranked = distinct_ts.withColumn("_version", F.row_number().over(by_age))
    return ranked.where(F.col("_version") <= max_versions).select(*STORE_COLUMNS)


def kv_scan(store: DataFrame) -> DataFrame:
    """Newest value and ts of every cell, ordered by row key (UTF-8 byte order), family,
    qualifier."""
    latest = store.groupBy(*CELL).agg(
        F.max_by("value", "ts").alias("value"), F.max("ts").alias("ts")
    )
    return latest.orderBy(*CELL)


def kv_get_rows(store: DataFrame, keys: list[str]) -> DataFrame:
    """Current cells of the given row keys, as one ``family:qualifier -> value`` map per key.

    Keys without cells give no row; a key listed twice gives one row. The keys are a filter that
    reaches the stored files. Those are sorted by row key, so that parts without these keys aren't read.
    """
    selected = store.where(F.col("row_key").isin(list(set(keys))))
    latest = selected.groupBy(*CELL).agg(F.max_by("value", "ts").alias("value"))
    return latest.groupBy("row_key").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(":", "family", "qualifier"), F.col("value")))
        ).alias("cells")
    )


def kv_cell_versions(store: DataFrame, row_key: str, column: str) -> DataFrame:
    """Stored versions of one cell (``family:qualifier``) or of a whole family of one row,
    newest first, then by qualifier."""
    cond = F.col("row_key") == row_key
    if ":" in column:
        family, qualifier = column.split(":", 1)
        cond = cond & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    else:
        cond = cond & (F.col("family") == column)
    return store.where(cond).select(*STORE_COLUMNS).orderBy(F.col("ts").desc(), F.col("qualifier"))
