"""Profile, account and bot reports as jobs over the stored tables at a location.

Batches of lookups come from the change tables: the emails of requested user changes,
and the owner and name of requested account creations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import entities, metrics
from ledgerlens.session import use_utc
from ledgerlens.sources.tables import read_table


def _read(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, location, name) for name in names]


def user_profiles(spark: SparkSession, location: str) -> DataFrame:
    """All user profiles without the password hash."""
    (users,) = _read(spark, location, "users")
    return entities.user_profiles(users)


def users_by_email(spark: SparkSession, location: str) -> DataFrame:
    """Profiles of the users whose email appears in the requested user changes."""
    users, changes = _read(spark, location, "users", "user_changes")
    return entities.users_by_email(users, changes.select("email").distinct())


def active_accounts(spark: SparkSession, location: str) -> DataFrame:
    """All active exchange accounts, without credentials."""
    (accounts,) = _read(spark, location, "accounts")
    return entities.active_accounts(accounts)


def inactive_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Soft-deleted accounts that requested account creations would revive."""
    accounts, changes = _read(spark, location, "accounts", "account_changes")
    keys = changes.where(F.col("op") == "create").select("user_id", "name").distinct()
    return entities.inactive_accounts(accounts, keys)


def accounts_with_status(spark: SparkSession, location: str) -> DataFrame:
    """Active accounts flagged with whether any bot is linked to them."""
    accounts, bots = _read(spark, location, "accounts", "bots")
    return entities.accounts_with_status(accounts, bots)


def list_users(spark: SparkSession, location: str) -> DataFrame:
    """All user profiles with their place in newest-first order."""
    (users,) = _read(spark, location, "users")
    return entities.list_users(users)


def bot_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per bot: link, status, counters and P&L."""
    bots, accounts = _read(spark, location, "bots", "accounts")
    return entities.bot_stats(bots, accounts)


def fleet_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Per user: total bot P&L, running bots, trades and win rate weighted by number of trades."""
    (bots,) = _read(spark, location, "bots")
    return metrics.fleet_metrics(bots)


def bots_with_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Every bot with the name of its linked account, or NULL."""
    bots, accounts = _read(spark, location, "bots", "accounts")
    return entities.bots_with_accounts(bots, accounts).select(
        "id", "user_id", "name", "strategy", "status", "win_rate", "profit_factor", "trades",
        "initial_holding", "holding", "account_id", "account_name", "created_at", "updated_at",
    )


def requested_user_bots(spark: SparkSession, location: str) -> DataFrame:
    """All bots of the users who asked for a bot change."""
    bots, changes = _read(spark, location, "bots", "bot_changes")
    return entities.user_bots(bots, changes.select("user_id").distinct())
