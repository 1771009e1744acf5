"""Tables routed to databases: each table is read from and written to the database its
routing rule names, else the default database.

A database is a namespace of the session catalog; its tables live under the database
location, which on a cluster is shared storage. For an external relational database,
``jdbc_reader`` reads a table in parallel slices of a numeric key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "default"


def route(table: str, routes: dict[str, str], default: str = DEFAULT_DATABASE) -> str:
    """The database a table belongs to."""
    return routes.get(table, default)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    if database == DEFAULT_DATABASE or spark.catalog.databaseExists(database):
        return
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def write_routed(df: DataFrame, table: str, routes: dict[str, str], mode: str = "overwrite",
                 locations: dict[str, str] | None = None) -> str:
    """Write ``df`` as ``table`` in its routed database; returns the qualified name."""
    db = route(table, routes)
    ensure_database(df.sparkSession, db, (locations or {}).get(db))
    name = f"`{db}`.`{table}`"
    writer = df.write.mode(mode).format("parquet")
    if locations and db in locations:
        # A new folder for each write: the catalog of another session may not know the old table.
        writer = writer.option("path", f"{locations[db]}/{table}-{uuid.uuid4().hex}")
    writer.saveAsTable(name)
    return name


def read_routed(spark: SparkSession, table: str, routes: dict[str, str]) -> DataFrame:
    """Read ``table`` from its routed database."""
    return spark.table(f"`{route(table, routes)}`.`{table}`")


def jdbc_reader(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table over JDBC in ``partitions`` parallel key ranges."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
