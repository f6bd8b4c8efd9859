"""Upkeep of the stored balance history: daily figures and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roll_up_balances(balances: DataFrame) -> DataFrame:
    """One row per account and UTC date: open, close, low, high, row count, first and last time.

    The open is the day's earliest snapshot (ties by smaller id), the close its latest (ties
    by larger id).  Rows without a time are left out.
    """
    snapshot = F.struct("recorded_at", "id", "total_balance_usd")
    days = balances.where(F.col("recorded_at").isNotNull()).groupBy("account_id", F.to_date("recorded_at").alias("recorded_date"))
    return days.agg(
        F.min(snapshot).alias("first"), F.max(snapshot).alias("last"), F.min("total_balance_usd").alias("low_usd"),
        F.max("total_balance_usd").alias("high_usd"), F.count("*").alias("snapshots"),
    ).select(
        "account_id", "recorded_date", F.col("first.total_balance_usd").alias("open_usd"), F.col("last.total_balance_usd").alias("close_usd"),
        "low_usd", "high_usd", "snapshots", F.col("first.recorded_at").alias("first_at"), F.col("last.recorded_at").alias("last_at"),
    )


def missing_snapshots(snapshots: DataFrame, recorded: DataFrame) -> DataFrame:
    """The ``snapshots`` of account minutes without a row in ``recorded``."""
    def minute(df: DataFrame) -> DataFrame:
        return df.withColumn("minute", F.date_trunc("minute", "recorded_at"))

    known = minute(recorded.select("account_id", "recorded_at")).select("account_id", "minute").distinct()
    return minute(snapshots).join(known, ["account_id", "minute"], "left_anti").select("id", "account_id", "total_balance_usd", "recorded_at")


def edge_snapshots(balances: DataFrame) -> DataFrame:
    """The first and the last snapshot of each account and UTC day, as rows of the balance history.

    They decide every total, return and equity figure of whole days, so reports on them equal
    reports on the full history.  Ties go as there: first by smaller id, last by larger.  Edges of
    edges are edges, so new snapshots can be merged into stored ones.
    """
    snapshot = F.struct("recorded_at", "id", "total_balance_usd")
    days = balances.groupBy("account_id", F.to_date("recorded_at").alias("day")).agg(F.array_distinct(F.array(F.min(snapshot), F.max(snapshot))).alias("edges"))
    return days.select("account_id", F.inline("edges")).select("id", "account_id", "total_balance_usd", "recorded_at")
