"""Data-quality jobs: validated import of the dimension tables, key checks, bot link checks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality
from ledgerlens.session import use_utc, work_dir
from ledgerlens.sources.tables import read_table

VALIDATED_TABLES = ("users", "accounts", "bots")


def load_validated_tables(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Import users, accounts and bots with their declared schemas and run the row rules.

    Valid rows (warnings included) are written to ``<out_dir>/valid/<table>`` and
    quarantined rows, with their reasons, to ``<out_dir>/quarantine/<table>``.  Returns the
    issue report (``table_name, id, reasons, warnings``) read back from
    ``<out_dir>/report``.
    """
    use_utc(spark)
    target = out_dir or work_dir(spark, "load_validated_tables")
    reports = []
    for table in VALIDATED_TABLES:
        valid, quarantined, report = quality.validate_rows(read_table(spark, location, table), table)
        valid.write.mode("overwrite").parquet(os.path.join(target, "valid", table))
        quarantined.write.mode("overwrite").parquet(os.path.join(target, "quarantine", table))
        reports.append(report)
    report = reduce(DataFrame.unionByName, reports)
    report.write.mode("overwrite").parquet(os.path.join(target, "report"))
    return spark.read.schema(report.schema).parquet(os.path.join(target, "report"))


def check_keys(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate keys and orphaned references across the stored tables."""
    use_utc(spark)
    names = ("users", "accounts", "bots", "balance_history", "webhook_logs", "positions")
    return quality.check_keys({name: read_table(spark, location, name) for name in names})


def check_bot_links(spark: SparkSession, location: str) -> DataFrame:
    """Verdict on the account link of every requested bot creation or update."""
    use_utc(spark)
    changes, accounts, bots = (read_table(spark, location, n) for n in ("bot_changes", "accounts", "bots"))
    return quality.check_bot_links(changes, accounts, bots)
