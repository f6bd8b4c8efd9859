"""Sinks: publishing reports and writing new table versions.

Plain Parquet folders cannot be updated in place, so a job that changes a small table
writes the new version to a new location and reports its rejects next to it.  The balance
history and the webhook log grow as history tables (:mod:`ledgerlens.sources.history_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_report(df: DataFrame, location: str) -> DataFrame:
    """Publish report rows as JSON files and return them read back with the same schema."""
    df.write.mode("overwrite").json(location)
    return df.sparkSession.read.schema(df.schema).json(location)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write a new version of a table to ``location`` and return it read back."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
