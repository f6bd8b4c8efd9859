"""Users, accounts and bots: profile lookups, account status and bot reports.

Point lookups of the request-serving world take a DataFrame of keys and become semi
joins, so one run answers a whole batch of lookups.  Credentials (``api_key``,
``api_secret``, ``password_hash``) never appear in a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import global_positions

PROFILE_COLUMNS = ["id", "name", "email", "created_at", "updated_at"]
ACCOUNT_COLUMNS = ["id", "user_id", "name", "base_url", "margin_enabled", "is_active", "created_at", "updated_at"]


def user_profiles(users: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """All user profiles, or those whose ``id`` is in ``keys``, without the password hash."""
    profiles = users.select(*PROFILE_COLUMNS)
    if keys is not None:
        profiles = profiles.join(keys.select("id"), "id", "left_semi")
    return profiles


def users_by_email(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Users whose email equals one of ``emails.email`` exactly (case and spaces matter)."""
    keys = emails.select("email").where(F.col("email").isNotNull())
    return users.join(keys, "email", "left_semi").select(*PROFILE_COLUMNS)


def active_accounts(accounts: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Accounts with ``is_active`` true (false and NULL left out), optionally by ``keys``.

    ``keys`` holds ``user_id`` and optionally ``id``; an account matches on all key columns.
    """
    active = accounts.where(F.col("is_active")).select(*ACCOUNT_COLUMNS)
    if keys is not None:
        on = [c for c in ("id", "user_id") if c in keys.columns]
        active = active.join(keys.select(*on), on, "left_semi")
    return active


def inactive_accounts(accounts: DataFrame, keys: DataFrame) -> DataFrame:
    """Soft-deleted accounts (``is_active`` false) matching ``keys`` on owner and exact name."""
    wanted = keys.select("user_id", "name").where(F.col("name").isNotNull())
    return (
        accounts.where(~F.col("is_active"))
        .join(wanted, ["user_id", "name"], "left_semi")
        .select(*ACCOUNT_COLUMNS)
    )


def accounts_with_status(accounts: DataFrame, bots: DataFrame) -> DataFrame:
    """Active accounts with ``account_active``: true when any bot links to the account.

    The flag means "has a bot", whatever the bot's status or owner; it is not ``is_active``.
    """
    linked = bots.where(F.col("account_id").isNotNull()).select(F.col("account_id").alias("id")).distinct()
    return (
        active_accounts(accounts)
        .join(linked.withColumn("account_active", F.lit(True)), "id", "left")
        .select(*ACCOUNT_COLUMNS, F.coalesce("account_active", F.lit(False)).alias("account_active"))
    )


def list_users(users: DataFrame) -> DataFrame:
    """All profiles with ``position``: 1-based place newest first (NULL time first, ties by id)."""
    order = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    return global_positions(user_profiles(users), order, "position").select(*PROFILE_COLUMNS, "position")


def user_bots(bots: DataFrame, keys: DataFrame) -> DataFrame:
    """Bots of the owners in ``keys.user_id`` (and ``keys.id`` when given)."""
    on = [c for c in ("id", "user_id") if c in keys.columns]
    return bots.join(keys.select(*on), on, "left_semi").select(*bots.columns)


def bots_with_accounts(bots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every bot with the name of its linked account (inactive accounts still match) or NULL."""
    names = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"))
    return bots.join(names, "account_id", "left")


def bot_stats(bots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bot report: link, status and counters with ``pnl = holding - initial_holding``.

    NULL counters report as 0 and a NULL status as ''; an unlinked bot keeps NULL link
    columns.
    """
    zero = F.lit(0)
    return bots_with_accounts(bots, accounts).select(
        F.col("id").alias("bot_id"),
        "user_id",
        "name",
        "strategy",
        F.coalesce("status", F.lit("")).alias("status"),
        "account_id",
        "account_name",
        (F.coalesce("holding", zero) - F.coalesce("initial_holding", zero)).cast("decimal(16,2)").alias("pnl"),
        F.coalesce("win_rate", zero).cast("decimal(5,2)").alias("win_rate"),
        F.coalesce("profit_factor", zero).cast("decimal(10,2)").alias("profit_factor"),
        F.coalesce("trades", zero).cast("int").alias("trades"),
    )
