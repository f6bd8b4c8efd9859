"""Upkeep jobs: apply change batches and retention, writing every new table version.

Each job reads the stored tables at ``location``, applies one batch, writes the new table
(and the rejected changes with ``seq`` and ``reason``) under ``out_dir`` and returns the
new table read back from there.  ``out_dir`` defaults to a fresh folder under the
session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import account_log, maintenance
from ledgerlens.plans.defaults import CHANGE_AS_OF, RETENTION_CUTOFF
from ledgerlens.session import use_utc, work_dir
from ledgerlens.sources.history_table import TIME_COLUMNS, open_history
from ledgerlens.sources.tables import read_table


def _read(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, location, name) for name in names]


def _publish(spark: SparkSession, table: DataFrame, rejects: DataFrame | None, target: str, name: str) -> DataFrame:
    path = os.path.join(target, name)
    table.write.mode("overwrite").parquet(path)
    if rejects is not None:
        rejects.write.mode("overwrite").parquet(os.path.join(target, "rejects"))
    return spark.read.schema(table.schema).parquet(path)


def insert_users(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Users after registering the batch's new users; rejects are written with reasons."""
    users, changes = _read(spark, location, "users", "user_changes")
    table, rejects = maintenance.insert_users(users, changes, as_of)
    return _publish(spark, table, rejects, out_dir or work_dir(spark, "insert_users"), "users")


def update_users(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Users after the batch's profile updates; rejects are written with reasons."""
    users, changes = _read(spark, location, "users", "user_changes")
    table, rejects = maintenance.update_users(users, changes, as_of)
    return _publish(spark, table, rejects, out_dir or work_dir(spark, "update_users"), "users")


def upsert_accounts(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Accounts after the batch's creations, applied as an upsert by owner and name."""
    accounts, changes = _read(spark, location, "accounts", "account_changes")
    table, rejects = maintenance.upsert_accounts(accounts, changes, as_of)
    return _publish(spark, table, rejects, out_dir or work_dir(spark, "upsert_accounts"), "accounts")


def replace_accounts(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Accounts after the batch's full replacements of name, credentials and host."""
    accounts, changes = _read(spark, location, "accounts", "account_changes")
    table, rejects = maintenance.replace_accounts(accounts, changes, as_of)
    return _publish(spark, table, rejects, out_dir or work_dir(spark, "replace_accounts"), "accounts")


def patch_accounts(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Accounts after the batch's renames and re-hosts of active accounts."""
    accounts, changes = _read(spark, location, "accounts", "account_changes")
    table, rejects = maintenance.patch_accounts(accounts, changes, as_of)
    return _publish(spark, table, rejects, out_dir or work_dir(spark, "patch_accounts"), "accounts")


def deactivate_accounts(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Accounts after the batch's soft deletes."""
    accounts, changes = _read(spark, location, "accounts", "account_changes")
    table = maintenance.deactivate_accounts(accounts, changes, as_of)
    return _publish(spark, table, None, out_dir or work_dir(spark, "deactivate_accounts"), "accounts")


def apply_account_changes(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Accounts after the whole mixed batch, each change applied to what the earlier ones left."""
    accounts, changes = _read(spark, location, "accounts", "account_changes")
    table, rejects = account_log.apply_account_changes(accounts, changes, as_of)
    return _publish(spark, table, rejects, out_dir or work_dir(spark, "apply_account_changes"), "accounts")


DELETE_ORDER = ("bots", "accounts", "users")


def _change_counts(spark: SparkSession, counts: dict[str, tuple[int, int]]) -> DataFrame:
    """``table_name, kept, removed`` from each table's number of rows before and after."""
    return spark.createDataFrame([(name, after, before - after) for name, (before, after) in counts.items()], "table_name string, kept long, removed long")


def delete_users(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Delete the users of ``op = 'delete'`` changes with their accounts, bots and balances.

    Children go first (balance history, bots, accounts, then users), so a run stopped half-way
    never leaves a child whose parent is gone.  The balance history is the history table in
    ``out_dir``, begun from ``location`` if missing; only its files that hold a deleted account's
    snapshots are written anew.  Returns kept and removed row counts per table.
    """
    tables = dict(zip(DELETE_ORDER, _read(spark, location, *DELETE_ORDER)))
    changes = read_table(spark, location, "user_changes")
    keys = changes.where(F.col("op") == "delete").select("user_id")
    target = out_dir or work_dir(spark, "delete_users")
    history = open_history(spark, location, "balance_history", target)
    before = history.count()
    history.delete(maintenance.accounts_of(tables["accounts"], keys), "account_id")
    counts = {"balance_history": (before, history.count())}
    remaining = maintenance.delete_users(tables, keys)
    for name in DELETE_ORDER:
        path = os.path.join(target, name)
        remaining[name].write.mode("overwrite").parquet(path)
        counts[name] = tables[name].count(), spark.read.schema(tables[name].schema).parquet(path).count()
    return _change_counts(spark, counts)


def purge_expired_rows(spark: SparkSession, location: str, cutoff=RETENTION_CUTOFF, history_dir: str | None = None) -> DataFrame:
    """Retention of balance snapshots and webhook logs older than ``cutoff``.

    Works on the history tables in ``history_dir``, begun from ``location`` if missing: days before
    the cutoff leave the table whole, and only the cutoff's own day is written anew, if at all.
    Rows exactly at the cutoff and rows without a time stay, so a second run removes nothing.
    Returns kept and removed counts per table.
    """
    use_utc(spark)
    target, counts = history_dir or work_dir(spark, "purge_expired_rows"), {}
    for name in TIME_COLUMNS:
        table = open_history(spark, location, name, target)
        before = table.count()
        table.expire(cutoff)
        counts[name] = before, table.count()
    return _change_counts(spark, counts)


def _bot_batch(spark, location, name, apply, out_dir):
    bots, accounts, changes = _read(spark, location, "bots", "accounts", "bot_changes")
    table, rejects = apply(bots, accounts, changes)
    return _publish(spark, table, rejects, out_dir or work_dir(spark, name), "bots")


def insert_bots(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Bots after the batch's creations."""
    users = read_table(spark, location, "users")
    return _bot_batch(spark, location, "insert_bots", lambda b, a, c: maintenance.insert_bots(b, a, users, c, as_of), out_dir)


def update_bots(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Bots after the batch's updates of name, strategy, initial holding and link."""
    return _bot_batch(spark, location, "update_bots", lambda b, a, c: maintenance.update_bots(b, a, c, as_of), out_dir)


def set_bot_status(spark: SparkSession, location: str, as_of=CHANGE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Bots after the batch's status changes."""
    return _bot_batch(spark, location, "set_bot_status", lambda b, a, c: maintenance.set_bot_status(b, c, as_of), out_dir)


def delete_bots(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Bots after the batch's deletions."""
    bots, changes = _read(spark, location, "bots", "bot_changes")
    return _publish(spark, maintenance.delete_bots(bots, changes), None, out_dir or work_dir(spark, "delete_bots"), "bots")
