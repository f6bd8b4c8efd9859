"""Small tables kept current beside the balance history, so that reports need not read it all.

``state_dir`` holds four history tables.  ``edges`` has the first and last snapshot of every account
and day; ``equity`` every user's daily equity; ``openings`` each account's latest close before every
month, where a calculation can begin; ``runs`` how far the history has been taken in.

A run reads the files that the balance history has gained since the run before.  It merges their
snapshots into the edges of their own days and computes equity anew from the month of the earliest
one.  Every step can be repeated, so a run that stopped is simply started again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators import balances, equity, history
from ledgerlens.session import use_utc, work_dir
from ledgerlens.sources.history_table import HistoryTable, open_history
from ledgerlens.sources.schemas import BALANCE_HISTORY
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.tables import read_table

RUNS = "taken_in bigint, owners bigint, finished_at timestamp"


def _table(spark: SparkSession, state_dir: str, name: str) -> HistoryTable:
    schema, time_column = {
        "edges": (BALANCE_HISTORY, "recorded_at"), "equity": (StructType.fromDDL(equity.EQUITY), "day"),
        "openings": (StructType.fromDDL(equity.OPENINGS), "month"), "runs": (StructType.fromDDL(RUNS), "finished_at"),
    }[name]
    return HistoryTable(spark, os.path.join(state_dir, name), schema, time_column, by_month=name == "equity")


def update_summaries(source: HistoryTable, accounts: DataFrame, state_dir: str) -> None:
    """Bring the tables in ``state_dir`` up to date with the history ``source`` and the current ``accounts``.

    Snapshots that the history has lost since, by retention, stay in the summaries.  When accounts
    were added, removed, deactivated or moved to another user, equity is computed anew for all days,
    from the edges.
    """
    spark = source.spark
    edges, daily, openings, runs = (_table(spark, state_dir, name) for name in ("edges", "equity", "openings", "runs"))
    last = runs.read().orderBy(F.desc("taken_in"), F.desc("finished_at")).first()
    version = source.version()
    owners = balances.active_accounts_of(accounts).agg(F.sum(F.xxhash64("account_id", "user_id") % 2**31)).first()[0] or 0
    new = history.edge_snapshots(source.read(F.col("since") > (last["taken_in"] if last else 0)))
    new = write_table(new, work_dir(spark, "new-edges"))
    days = [row["day"] for row in new.select(F.to_date("recorded_at").alias("day")).distinct().collect()]
    if days:
        touched = F.col("day").isin([day for day in days if day]) | (F.col("day").isNull() if None in days else F.lit(False))
        edges.replace(touched, history.edge_snapshots(edges.read(touched).union(new)))
    dated = [day for day in days if day]
    if last and last["owners"] != owners:
        dated = [row["day"] for row in edges.files().where("day IS NOT NULL").select(F.min("day").alias("day")).collect()]
    if dated:
        since = min(dated).replace(day=1)
        newest = edges.files().agg(F.max("day")).first()[0]
        start = openings.files().where(F.col("day") <= F.lit(since)).agg(F.max("day")).first()[0]
        opening = openings.read(F.col("day") == F.lit(start))
        closes = equity.daily_closes(edges.read(F.col("day") >= F.lit(since)))
        daily.replace(F.col("day") >= F.lit(since), equity.user_equity(closes, opening, accounts, since))
        openings.replace(F.col("day") > F.lit(since), equity.month_openings(closes, opening, since, newest))
    if dated or days or not last:
        runs.append(spark.createDataFrame([(version, owners, dt.datetime.now(dt.timezone.utc))], RUNS))


def maintain_user_equity(spark: SparkSession, location: str, history_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Every user's equity per day with a close, kept in a table that takes in new snapshots only."""
    use_utc(spark)
    source = open_history(spark, location, "balance_history", history_dir or work_dir(spark, "balance-history"))
    state_dir = state_dir or work_dir(spark, "summaries")
    update_summaries(source, read_table(spark, location, "accounts"), state_dir)
    return _table(spark, state_dir, "equity").read()


def summary_returns(spark: SparkSession, location: str, as_of, state_dir: str) -> DataFrame:
    """The period returns of all users from the maintained edges instead of the full history.

    ``as_of`` may not lie before the newest snapshot: within a day only its first and last are kept.
    """
    use_utc(spark)
    users, accounts = (read_table(spark, location, name) for name in ("users", "accounts"))
    return balances.period_returns(users, accounts, _table(spark, state_dir, "edges").read(), as_of)
