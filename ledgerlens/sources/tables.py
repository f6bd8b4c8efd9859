"""Typed scans of the stored and landed tables, and schema conforming.

A table named ``name`` lives at ``<location>/<name>.parquet`` (a file or a folder of
files, possibly date-partitioned).  Reads always use the declared schema, so a file
written with a different physical type is cast on load instead of being inferred, and
columns that an older file lacks get their declared defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``location`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


def import_jdbc(
    spark: SparkSession, url: str, name: str, properties: dict[str, str], partitions: int, source_table: str | None = None
) -> DataFrame:
    """Import table ``name`` from a relational database, read in ``partitions`` parallel ranges of ``id``.

    The id bounds come from one ``min``/``max`` query; Spark then issues one range query
    per partition, so no single connection reads the whole table.  The rows are conformed
    to the declared schema.  ``source_table`` names the table in the database when it
    differs from ``name``.
    """
    table = source_table or name
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) AS bounds", properties=properties).first()
    if bounds["lo"] is None:
        return conform(spark.read.jdbc(url, table, properties=properties), name)
    rows = spark.read.jdbc(
        url, table, column="id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=properties,
    )
    return conform(rows, name)


def conform(df: DataFrame, name: str, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Bring older or partial data to the current schema of table ``name``.

    A column missing from ``df`` gets its default from ``defaults``, else the one that the
    table declares, else NULL; a column that is present keeps its values, explicit NULLs included.  Every
    column is cast to its declared type, so inputs of different vintages can be combined
    with ``unionByName``.
    """
    schema = schemas.TABLES[name]
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            expr = F.col(field.name)
        else:
            expr = defaults.get(field.name, F.expr(field.metadata.get(schemas.EXISTS_DEFAULT, "NULL")))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def distinct_by_id(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a landed row.  Rows equal in ``id`` are copies."""
    return df.dropDuplicates(["id"])
