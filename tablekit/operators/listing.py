"""Record lists: lookups, search, filters, drill-down, counts and paging.

Every operator is a lazy DataFrame transformation, so a list screen (search, filter,
order, page, counts) composes into one plan that Catalyst optimises as a whole:
filters reach the Parquet scan and only the needed columns are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A list's display columns, in the given order."""
    return df.select(*columns)


def lookup_parent(child: DataFrame, parent: DataFrame, fk: str, label: str = "name",
                  alias: str = "parent", key: str = "id") -> DataFrame:
    """Each child row with its parent's ``label`` as ``alias``; rows without a parent keep
    a null. Parent keys are unique, so every child row appears once. Spark chooses a
    broadcast join when the parent side is measured to be small."""
    p = parent.select(F.col(key).alias("_pk"), F.col(label).alias(alias))
    return child.join(p, child[fk] == p["_pk"], "left").drop("_pk")


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given values; nulls never match."""
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def filter_recent(df: DataFrame, column: str, days: int, as_of: dt.date) -> DataFrame:
    """Rows whose date is on or after ``as_of`` minus ``days`` days (no upper bound)."""
    return df.where(F.col(column) >= F.date_sub(F.lit(as_of), days))


# Presets of the recent-birthday filter: preset value -> days subtracted from as_of.
RECENT_PRESETS = {"0": 1, "1": 15, "2": 30}


def recent_by_presets(df: DataFrame, column: str, as_of: dt.date,
                      presets: dict[str, int] = RECENT_PRESETS) -> DataFrame:
    """One row per preset and matching row, from a single scan."""
    matches = F.array(*[
        F.when(F.col(column) >= F.date_sub(F.lit(as_of), days), F.lit(name))
        for name, days in presets.items()
    ])
    return df.withColumn("preset", F.explode(F.array_compact(matches)))


def search_terms(query: str) -> list[str]:
    """A search query's terms: the text split on runs of white space."""
    return query.split()


def search_predicate(query: str, fields: Sequence[str]) -> Column:
    """Every term occurs, ignoring case, as a literal substring of some field."""
    cond = F.lit(True)
    for term in search_terms(query):
        t = F.lower(F.lit(term))
        any_field = F.lit(False)
        for field in fields:
            any_field = any_field | F.coalesce(F.lower(F.col(field)).contains(t), F.lit(False))
        cond = cond & any_field
    return cond


def search_text(df: DataFrame, query: str, fields: Sequence[str]) -> DataFrame:
    """Rows matching every term of ``query`` in one of ``fields``; an empty query keeps all."""
    return df.where(search_predicate(query, fields))


def date_part_bounds(year: int, month: int | None = None, day: int | None = None):
    """Half-open UTC instant range of a calendar year, month or day."""
    if day is not None:
        start = dt.datetime(year, month, day)
        end = start + dt.timedelta(days=1)
    elif month is not None:
        start = dt.datetime(year, month, 1)
        end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    else:
        start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    return start.replace(tzinfo=dt.timezone.utc), end.replace(tzinfo=dt.timezone.utc)


def date_parts_predicate(column: str, year: int, month: int | None = None,
                         day: int | None = None) -> Column:
    """A range predicate on the timestamp itself, so it pushes down to the scan."""
    start, end = date_part_bounds(year, month, day)
    c = F.col(column)
    return (c >= F.lit(start)) & (c < F.lit(end))


def filter_date_parts(df: DataFrame, column: str, year: int, month: int | None = None,
                      day: int | None = None) -> DataFrame:
    return df.where(date_parts_predicate(column, year, month, day))


_OPS = {
    "=": lambda c, v: c == v, "!=": lambda c, v: c != v, ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
}


def condition(kind: str, column: str, *args) -> Column:
    """One list filter condition.

    ``("number", col, op, value)``, ``("date_range", col, start, end)`` (start inclusive,
    end exclusive, either may be None), ``("in", col, values)`` and
    ``("contains", col, text)`` (ignoring case). A null fails every condition.
    """
    c = F.col(column)
    if kind == "number":
        op, value = args
        return _OPS[op](c, F.lit(value))
    if kind == "date_range":
        start, end = args
        cond = c.isNotNull()
        if start is not None:
            cond = cond & (c >= F.lit(start))
        if end is not None:
            cond = cond & (c < F.lit(end))
        return cond
    if kind == "in":
        (values,) = args
        return c.isin(list(values))
    if kind == "contains":
        (text,) = args
        return F.lower(c).contains(F.lower(F.lit(text)))
    raise ValueError(f"unknown condition kind {kind!r}")


def filter_conditions(df: DataFrame, conditions: Iterable[tuple]) -> DataFrame:
    """Rows satisfying every condition (see ``condition``). A null comparison is not
    true, so the row is dropped; the conditions stay plain comparisons so that they
    push down to the scan."""
    for spec in conditions:
        df = df.where(condition(*spec))
    return df


def nest_children(parent: DataFrame, child: DataFrame, fk: str, child_key: str = "id",
                  key: str = "id", as_list: str = "children") -> DataFrame:
    """Each parent with the ascending, distinct keys of its children; an empty list, never
    null, for parents without children."""
    lists = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_pk")).agg(
        F.array_sort(F.collect_set(child_key)).alias("_ids")
    )
    joined = parent.join(lists, parent[key] == lists["_pk"], "left")
    empty = F.array().cast(lists.schema["_ids"].dataType)
    return joined.drop("_pk").withColumn(as_list, F.coalesce(F.col("_ids"), empty)).drop("_ids")


def select_by_keys(df: DataFrame, keys, key: str = "id") -> DataFrame:
    """Rows whose key is in a selection. A list becomes an ``IN`` filter pushed to the
    scan; a DataFrame of keys is applied as a left-semi join."""
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(sorted(set(keys))))


def date_drilldown(df: DataFrame, column: str, year: int, month: int) -> DataFrame:
    """Years with data, months of ``year`` and days of ``year``-``month``, with counts, from
    one scan and one aggregation."""
    d = F.to_date(F.col(column))
    levels = F.array(
        F.struct(F.lit("year").alias("level"), F.trunc(d, "year").alias("value")),
        F.when(F.year(d) == year, F.struct(F.lit("month").alias("level"), F.trunc(d, "month").alias("value"))),
        F.when((F.year(d) == year) & (F.month(d) == month),
               F.struct(F.lit("day").alias("level"), d.alias("value"))),
    )
    exploded = df.where(F.col(column).isNotNull()).select(F.inline(F.array_compact(levels)))
    return exploded.groupBy("level", "value").agg(F.count(F.lit(1)).alias("count"))


def count_matches(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: ``matched`` rows satisfying the predicate and ``total`` rows."""
    return df.agg(
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    )


def _order_columns(order: Sequence) -> list[Column]:
    cols = []
    for o in order:
        if isinstance(o, Column):
            cols.append(o)
        elif isinstance(o, str) and o.startswith("-"):
            cols.append(F.col(o[1:]).desc())
        else:
            cols.append(F.col(o).asc())
    return cols


def limit_offset(df: DataFrame, order: Sequence, limit: int = 20, offset: int = 0) -> DataFrame:
    """Rows at places ``offset + 1`` to ``offset + limit`` of a total order, with their
    1-based ``position``.

    The order must be total (end it with a key). Spark keeps a bounded top-(offset +
    limit) per task and merges them, so cost grows with the offset; for deep pages use
    ``page_after``. The window that numbers the page runs over at most ``limit`` rows.
    """
    cols = _order_columns(order)
    page = df.orderBy(*cols).offset(offset).limit(limit)
    return page.withColumn(
        "position", (F.lit(offset) + F.row_number().over(Window.orderBy(*cols))).cast("long")
    )


def paginate(df: DataFrame, page: int, per_page: int = 10, order: Sequence = ("-id",)) -> DataFrame:
    """One numbered page (pages start at 1) of a total order."""
    return limit_offset(df, order, per_page, (page - 1) * per_page)


def page_after(df: DataFrame, key: str, after, limit: int = 20, descending: bool = False) -> DataFrame:
    """Keyset paging: the next ``limit`` rows after key value ``after`` (None for the first
    page). The filter pushes down, so deep pages cost the same as the first."""
    c = F.col(key)
    if after is not None:
        df = df.where(c < F.lit(after) if descending else c > F.lit(after))
    return df.orderBy(c.desc() if descending else c.asc()).limit(limit)
