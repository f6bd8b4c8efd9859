"""Table upkeep: validated change batches, cascading deletes and retention.

Plain Parquet tables cannot be updated in place, so each operator takes the current table
and a batch of changes and returns ``(new_table, rejects)``; the caller writes the new
table to a new location.  ``rejects`` holds ``seq``, ``op`` and ``reason`` of every change
that was not applied, so applied plus rejected equals the batch.

Order inside a batch follows ``seq``.  For one target row only the highest ``seq``
applies (the others are 'superseded').  For a contested unique value (an email, a name
per owner, an id) the lowest ``seq`` wins, and values held before the batch count as
taken, so swapping two values needs two batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import length_over, nonempty, ts_lit
from ledgerlens.functions.joins import broadcast_if_small
from ledgerlens.operators.quality import check_bot_links
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.schemas import DEFAULT_BASE_URL

MAX_TEXT = 255


def _union(frames: list[DataFrame]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    return reduce(DataFrame.unionByName, frames) if frames else None


def _rejects(df: DataFrame, reason: Column | str) -> DataFrame:
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return df.select("seq", "op", reason_col.alias("reason"))


def _all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def first_come(candidates: DataFrame, groups: list[list[str]]) -> tuple[DataFrame, DataFrame]:
    """Accept changes in ``seq`` order while their values in ``groups`` stay unique.

    A change is accepted when no earlier accepted change shares one of its key groups
    (a group with a NULL column never conflicts).  Each round accepts every pending
    change that is first in all its groups and rejects the later changes sharing a key
    with one of them; rounds repeat until nothing is pending.  Per-group minima are
    partial aggregations, so a hot key does not gather its rows on one task.
    """
    columns = candidates.columns
    if len(groups) == 1:
        # one unique value per change: the first change per value wins, exactly, in one pass
        group = groups[0]
        first = candidates.where(_all_present(group)).groupBy(*group).agg(F.min("seq").alias("__first"))
        marked = candidates.join(first, group, "left")
        wins = F.col("__first").isNull() | (F.col("__first") == F.col("seq"))
        return marked.where(wins).select(*columns), marked.where(~wins).select(*columns)
    checkpoint_root(candidates.sparkSession)
    accepted: list[DataFrame] = []
    rejected: list[DataFrame] = []
    pending = candidates
    while True:
        flagged = pending
        firsts = []
        for i, group in enumerate(groups):
            first = pending.where(_all_present(group)).groupBy(*group).agg(F.min("seq").alias(f"__first{i}"))
            flagged = flagged.join(first, group, "left")
            firsts.append(F.col(f"__first{i}").isNull() | (F.col(f"__first{i}") == F.col("seq")))
        # one materialisation per round cuts the lineage the next round builds on
        flagged = flagged.withColumn("__wins", reduce(lambda a, b: a & b, firsts)).checkpoint(eager=True)
        winners = flagged.where(F.col("__wins")).select(*columns)
        accepted.append(winners)
        blocked = flagged.where(~F.col("__wins")).select(*columns)
        if blocked.isEmpty():
            break
        losers = _union(
            [blocked.join(winners.where(_all_present(g)).select(*g).distinct(), g, "left_semi") for g in groups]
        ).dropDuplicates(["seq"])
        rejected.append(losers)
        pending = blocked.join(losers.select("seq"), "seq", "left_anti")
    empty = candidates.limit(0)
    return _union(accepted) or empty, _union(rejected) or empty


def latest_per_target(changes: DataFrame, target: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split changes into the highest-``seq`` change per target and the superseded rest."""
    last = changes.groupBy(*target).agg(F.max("seq").alias("__last"))
    marked = changes.join(last, target, "left")
    keep = marked.where(F.col("seq") == F.col("__last")).drop("__last")
    superseded = marked.where(F.col("seq") != F.col("__last")).drop("__last")
    return keep, superseded


def _missing(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [nonempty(F.col(c)).isNull() for c in cols])


def _too_long(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [length_over(F.col(c), MAX_TEXT) for c in cols])


# ---------------------------------------------------------------------------- users


def insert_users(users: DataFrame, changes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Register new users from ``op = 'create'`` changes.

    Rejected: a NULL or empty name, email or password hash ('missing_field'); a name or
    email over 255 characters ('too_long'); an id already used ('id_taken'); an email held
    by a stored user, exact and case-sensitive ('email_taken'); the same email or id as
    an earlier accepted change of the batch ('taken_in_batch').
    """
    creates = changes.where(F.col("op") == "create")
    ids = users.select(F.col("id").alias("user_id"), F.lit(True).alias("__id_used"))
    emails = users.select("email", F.lit(True).alias("__email_used")).dropDuplicates(["email"])
    reason = (
        F.when(_missing("name", "email", "password_hash"), F.lit("missing_field"))
        .when(_too_long("name", "email"), F.lit("too_long"))
        .when(F.col("__id_used").isNotNull(), F.lit("id_taken"))
        .when(F.col("__email_used").isNotNull(), F.lit("email_taken"))
    )
    checked = creates.join(ids, "user_id", "left").join(emails, "email", "left").withColumn("__reason", reason)
    candidates = checked.where(F.col("__reason").isNull()).select(*changes.columns)
    accepted, clashing = first_come(candidates, [["email"], ["user_id"]])
    stamp = ts_lit(as_of)
    inserted = accepted.select(
        F.col("user_id").alias("id"), "name", "email", "password_hash",
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    new_users = users.select(*inserted.columns).unionByName(inserted)
    rejects = _union([
        _rejects(checked.where(F.col("__reason").isNotNull()), F.col("__reason")),
        _rejects(clashing, "taken_in_batch"),
    ])
    return new_users, rejects


def update_users(users: DataFrame, changes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Apply ``op = 'update'`` profile changes: name and email, and the hash when given.

    Only the highest ``seq`` per user applies.  Rejected: no such user ('not_found'); a
    NULL or empty name or email ('missing_field'); over 255 characters ('too_long'); an
    email held by another user before the batch ('email_taken') or by a lower-``seq``
    applied change for another user ('taken_in_batch').  A NULL or empty hash keeps the
    old one; ``created_at`` stays.
    """
    updates, superseded = latest_per_target(changes.where(F.col("op") == "update"), ["user_id"])
    current = users.select(F.col("id").alias("user_id"), F.lit(True).alias("__exists"))
    holders = users.select("email", F.col("id").alias("__holder"))
    checked = (
        updates.join(current, "user_id", "left")
        .join(holders, "email", "left")
        .withColumn(
            "__reason",
            F.when(F.col("__exists").isNull(), F.lit("not_found"))
            .when(_missing("name", "email"), F.lit("missing_field"))
            .when(_too_long("name", "email"), F.lit("too_long"))
            .when(F.col("__holder").isNotNull() & (F.col("__holder") != F.col("user_id")), F.lit("email_taken")),
        )
    )
    # one row per change even when a stored email is duplicated
    reasons = checked.groupBy("seq").agg(F.max("__reason").alias("__reason"))
    checked = updates.join(reasons, "seq")
    candidates = checked.where(F.col("__reason").isNull()).select(*changes.columns)
    applied, clashing = first_come(candidates, [["email"]])
    change_cols = applied.select(
        F.col("user_id").alias("id"),
        F.col("name").alias("__name"),
        F.col("email").alias("__email"),
        F.col("password_hash").alias("__hash"),
        F.lit(True).alias("__applied"),
    )
    changed = F.col("__applied").isNotNull()
    new_users = users.join(change_cols, "id", "left").select(
        "id",
        F.when(changed, F.col("__name")).otherwise(F.col("name")).alias("name"),
        F.when(changed, F.col("__email")).otherwise(F.col("email")).alias("email"),
        F.when(changed, F.coalesce(nonempty(F.col("__hash")), F.col("password_hash"))).otherwise(F.col("password_hash")).alias("password_hash"),
        "created_at",
        F.when(changed, ts_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    rejects = _union([
        _rejects(superseded, "superseded"),
        _rejects(checked.where(F.col("__reason").isNotNull()), F.col("__reason")),
        _rejects(clashing, "taken_in_batch"),
    ])
    return new_users, rejects


def accounts_of(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """``account_id`` of every account, active or not, of the users in ``users.user_id``."""
    owners = broadcast_if_small(users.select("user_id").where(F.col("user_id").isNotNull()).distinct())
    return broadcast_if_small(accounts.join(owners, "user_id", "left_semi").select(F.col("id").alias("account_id")))


def delete_users(tables: dict[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """Remove the users in ``keys.user_id`` with their accounts and bots.

    Returns the new ``users``, ``accounts`` and ``bots``.  Webhook logs are untouched, and a bot
    of another user linked to a removed account keeps its row.  Unknown ids are ignored.
    """
    doomed = broadcast_if_small(keys.select("user_id").where(F.col("user_id").isNotNull()).distinct())
    return {
        "bots": tables["bots"].join(doomed, "user_id", "left_anti"),
        "accounts": tables["accounts"].join(doomed, "user_id", "left_anti"),
        "users": tables["users"].join(doomed.select(F.col("user_id").alias("id")), "id", "left_anti"),
    }


# ------------------------------------------------------------------------- accounts

ACCOUNT_TABLE = ["id", "user_id", "name", "api_key", "api_secret", "base_url", "margin_enabled", "is_active", "created_at", "updated_at"]


def _overlay(accounts: DataFrame, applied: DataFrame, sets: dict[str, Column], as_of) -> DataFrame:
    """Accounts with ``sets`` (expressions over ``__``-prefixed change columns) applied."""
    renamed = applied.select(
        F.col("account_id").alias("id"),
        *[F.col(c).alias(f"__{c}") for c in ("name", "api_key", "api_secret", "base_url")],
        F.lit(True).alias("__applied"),
    )
    changed = F.col("__applied").isNotNull()
    cols = []
    for c in ACCOUNT_TABLE:
        if c in sets:
            cols.append(F.when(changed, sets[c]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, ts_lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return accounts.join(renamed, "id", "left").select(*cols)


def upsert_accounts(accounts: DataFrame, changes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Apply ``op = 'create'`` changes as an upsert by owner and exact name.

    * An inactive match is revived: new credentials and host, active again, same id,
      name, creation time and history.
    * An active (or NULL-status) match is a 'conflict'.
    * No match inserts the change's ``account_id`` (NULL host becomes the default host,
      '' stays ''), margin disabled and active.
    Also rejected: a NULL or empty name or credential ('missing_field'), a value over 255
    characters ('too_long'), an id already used ('id_taken').  Among changes for one owner
    and name the smallest ``seq`` that is not refused applies; later ones, and later uses of
    an inserted id, are refused ('conflict' or 'taken_in_batch').
    """
    creates = changes.where(F.col("op") == "create")
    static = F.when(_missing("name", "api_key", "api_secret"), F.lit("missing_field")).when(
        _too_long("name", "api_key", "api_secret", "base_url"), F.lit("too_long")
    )
    checked = creates.withColumn("__reason", static)
    valid = checked.where(F.col("__reason").isNull()).select(*changes.columns)
    stored = accounts.select(
        "user_id", "name", F.col("id").alias("__match_id"), F.col("is_active").alias("__match_active")
    )
    matched = valid.join(stored, ["user_id", "name"], "left")
    inactive = F.coalesce(F.col("__match_active") == F.lit(False), F.lit(False))
    revive, later = first_come(matched.where(F.col("__match_id").isNotNull() & inactive), [["user_id", "name"]])
    conflict = matched.where(F.col("__match_id").isNotNull() & ~inactive)
    fresh = matched.where(F.col("__match_id").isNull()).select(*changes.columns)
    used = accounts.select(F.col("id").alias("account_id"))
    free = fresh.join(used, "account_id", "left_anti")
    id_taken = fresh.join(used, "account_id", "left_semi")
    # a refused creation does not stand in the way of later ones
    inserts, clashing = first_come(free, [["user_id", "name"], ["account_id"]])
    revived = _overlay(
        accounts,
        revive.select(F.col("__match_id").alias("account_id"), "name", "api_key", "api_secret", "base_url"),
        {
            "api_key": F.col("__api_key"),
            "api_secret": F.col("__api_secret"),
            "base_url": F.col("__base_url"),
            "is_active": F.lit(True),
        },
        as_of,
    )
    stamp = ts_lit(as_of)
    inserted = inserts.select(
        F.col("account_id").alias("id"),
        "user_id",
        "name",
        "api_key",
        "api_secret",
        F.coalesce(F.col("base_url"), F.lit(DEFAULT_BASE_URL)).alias("base_url"),
        F.lit(False).alias("margin_enabled"),
        F.lit(True).alias("is_active"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    rejects = _union([
        _rejects(checked.where(F.col("__reason").isNotNull()), F.col("__reason")),
        _rejects(later, "conflict"),
        _rejects(conflict, "conflict"),
        _rejects(id_taken, "id_taken"),
        _rejects(clashing, "taken_in_batch"),
    ])
    return revived.unionByName(inserted), rejects


def _name_clashes(candidates: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split renames into those free of another account's name (same user) and clashes."""
    others = accounts.select("user_id", F.col("name").alias("__new_name"), F.col("id").alias("__holder"))
    flagged = candidates.join(others, ["user_id", "__new_name"], "left").withColumn(
        "__clash", F.col("__holder").isNotNull() & (F.col("__holder") != F.col("account_id"))
    )
    clash = flagged.groupBy("seq").agg(F.max("__clash").alias("__clash"))
    marked = candidates.join(clash, "seq")
    return marked.where(~F.col("__clash")).drop("__clash"), marked.where(F.col("__clash")).drop("__clash")


def replace_accounts(accounts: DataFrame, changes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Apply ``op = 'replace'``: overwrite name, credentials and host, active or not.

    Only the highest ``seq`` per account applies.  A change matches on id and owner.
    Rejected: no match ('not_found'); a NULL name or credential ('missing_field'); a value
    over 255 characters ('too_long'); a name held by another account of the user
    ('name_taken'), also by a lower-``seq`` applied change ('taken_in_batch').
    """
    replaces, superseded = latest_per_target(changes.where(F.col("op") == "replace"), ["account_id", "user_id"])
    owners = accounts.select(F.col("id").alias("account_id"), "user_id", F.lit(True).alias("__match"))
    reason = (
        F.when(F.col("__match").isNull(), F.lit("not_found"))
        .when(F.col("name").isNull() | F.col("api_key").isNull() | F.col("api_secret").isNull(), F.lit("missing_field"))
        .when(_too_long("name", "api_key", "api_secret", "base_url"), F.lit("too_long"))
    )
    checked = replaces.join(owners, ["account_id", "user_id"], "left").withColumn("__reason", reason)
    candidates = checked.where(F.col("__reason").isNull()).select(*changes.columns).withColumn("__new_name", F.col("name"))
    free, taken = _name_clashes(candidates, accounts)
    applied, clashing = first_come(free, [["user_id", "__new_name"]])
    new_accounts = _overlay(
        accounts,
        applied,
        {"name": F.col("__name"), "api_key": F.col("__api_key"), "api_secret": F.col("__api_secret"), "base_url": F.col("__base_url")},
        as_of,
    )
    rejects = _union([
        _rejects(superseded, "superseded"),
        _rejects(checked.where(F.col("__reason").isNotNull()), F.col("__reason")),
        _rejects(taken, "name_taken"),
        _rejects(clashing, "taken_in_batch"),
    ])
    return new_accounts, rejects


def patch_accounts(accounts: DataFrame, changes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Apply ``op = 'patch'``: rename or re-host active accounts; '' or NULL keeps a value.

    Only the highest ``seq`` per account applies.  A change matches on id and owner of an
    active account.  Rejected: no active match ('not_found'); a value over 255 characters
    ('too_long'); a new name held by another account of the user, inactive ones included
    ('name_taken'), or by a lower-``seq`` applied rename ('taken_in_batch').
    """
    patches, superseded = latest_per_target(changes.where(F.col("op") == "patch"), ["account_id", "user_id"])
    owners = accounts.where(F.col("is_active")).select(
        F.col("id").alias("account_id"), "user_id", F.lit(True).alias("__match"), F.col("name").alias("__old_name")
    )
    reason = F.when(F.col("__match").isNull(), F.lit("not_found")).when(_too_long("name", "base_url"), F.lit("too_long"))
    checked = patches.join(owners, ["account_id", "user_id"], "left").withColumn("__reason", reason)
    candidates = (
        checked.where(F.col("__reason").isNull())
        .withColumn("__new_name", F.coalesce(nonempty(F.col("name")), F.col("__old_name")))
        .select(*changes.columns, "__new_name")
    )
    free, taken = _name_clashes(candidates, accounts)
    applied, clashing = first_come(free, [["user_id", "__new_name"]])
    new_accounts = _overlay(
        accounts,
        applied,
        {
            "name": F.coalesce(nonempty(F.col("__name")), F.col("name")),
            "base_url": F.coalesce(nonempty(F.col("__base_url")), F.col("base_url")),
        },
        as_of,
    )
    rejects = _union([
        _rejects(superseded, "superseded"),
        _rejects(checked.where(F.col("__reason").isNotNull()), F.col("__reason")),
        _rejects(taken, "name_taken"),
        _rejects(clashing, "taken_in_batch"),
    ])
    return new_accounts, rejects


def deactivate_accounts(accounts: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Soft-delete accounts matched by id and owner by ``op = 'deactivate'`` changes.

    History and bot links remain; a change matching nothing changes nothing.
    """
    keys = (
        changes.where(F.col("op") == "deactivate")
        .select(F.col("account_id").alias("id"), "user_id", F.lit(True).alias("__hit"))
        .dropDuplicates(["id", "user_id"])
    )
    hit = F.col("__hit").isNotNull()
    return accounts.join(keys, ["id", "user_id"], "left").select(
        *[
            F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
            else F.when(hit, ts_lit(as_of)).otherwise(F.col(c)).alias(c) if c == "updated_at"
            else F.col(c)
            for c in ACCOUNT_TABLE
        ]
    )


# ----------------------------------------------------------------------------- bots

BOT_TABLE = [
    "id", "user_id", "name", "strategy", "status", "win_rate", "profit_factor", "trades",
    "initial_holding", "holding", "account_id", "created_at", "updated_at",
]
BOT_STATUSES = ("STOPPED", "RUNNING", "PAUSED", "ERROR")


def _with_link_verdicts(changes: DataFrame, accounts: DataFrame, bots: DataFrame) -> DataFrame:
    verdicts = check_bot_links(changes, accounts, bots).select("seq", F.col("verdict").alias("__link"))
    return changes.join(verdicts, "seq", "left")


def _name_holders(bots: DataFrame) -> DataFrame:
    return bots.groupBy("user_id", "name").agg(F.min("id").alias("__first_holder"), F.max("id").alias("__last_holder"))


def _bot_reason(extra: Column | None = None) -> Column:
    other_holder = (F.col("__first_holder") != F.col("bot_id")) | (F.col("__last_holder") != F.col("bot_id"))
    reason = F.when(_missing("name", "strategy"), F.lit("missing_field")).when(_too_long("name", "strategy"), F.lit("too_long"))
    if extra is not None:
        reason = F.when(extra.isNotNull(), extra).otherwise(reason)
    return (
        F.when(reason.isNotNull(), reason)
        .when(F.col("__link") == F.lit("not_found"), F.lit("account_not_found"))
        .when(F.col("__link") == F.lit("conflict"), F.lit("account_taken"))
        .when(F.coalesce(other_holder, F.lit(False)), F.lit("name_taken"))
    )


def insert_bots(bots: DataFrame, accounts: DataFrame, users: DataFrame, changes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Create bots from ``op = 'create'`` changes: STOPPED, zero counters, zero holding.

    A missing initial holding becomes 0.  Rejected: a NULL or empty name or strategy
    ('missing_field'); over 255 characters ('too_long'); an id already used ('id_taken');
    an owner that does not exist ('user_not_found'); a link to an account that is not the user's active account ('account_not_found') or
    that another bot holds ('account_taken'); a name another bot of the user holds
    ('name_taken'); a name, id or account claimed by an earlier accepted change of the
    batch ('taken_in_batch').
    """
    creates = _with_link_verdicts(changes.where(F.col("op") == "create"), accounts, bots)
    used = bots.select(F.col("id").alias("bot_id"), F.lit(True).alias("__id_used"))
    owners = users.select(F.col("id").alias("user_id"), F.lit(True).alias("__owner")).distinct()
    refused = F.when(F.col("__id_used").isNotNull(), F.lit("id_taken")).when(F.col("__owner").isNull(), F.lit("user_not_found"))
    checked = (
        creates.join(used, "bot_id", "left")
        .join(owners, "user_id", "left")
        .join(_name_holders(bots), ["user_id", "name"], "left")
        .withColumn("__reason", _bot_reason(refused))
    )
    candidates = checked.where(F.col("__reason").isNull()).select(*changes.columns)
    accepted, clashing = first_come(candidates, [["user_id", "name"], ["bot_id"], ["account_id"]])
    stamp = ts_lit(as_of)
    zero = F.lit(0)
    inserted = accepted.select(
        F.col("bot_id").alias("id"), "user_id", "name", "strategy",
        F.lit("STOPPED").alias("status"),
        zero.cast("decimal(5,2)").alias("win_rate"),
        zero.cast("decimal(10,2)").alias("profit_factor"),
        zero.cast("int").alias("trades"),
        F.coalesce(F.col("initial_holding"), zero.cast("decimal(15,2)")).alias("initial_holding"),
        zero.cast("decimal(15,2)").alias("holding"),
        "account_id",
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    rejects = _union([
        _rejects(checked.where(F.col("__reason").isNotNull()), F.col("__reason")),
        _rejects(clashing, "taken_in_batch"),
    ])
    return bots.select(*BOT_TABLE).unionByName(inserted), rejects


def _overlay_bots(bots: DataFrame, applied: DataFrame, sets: dict[str, Column], as_of) -> DataFrame:
    renamed = applied.select(
        F.col("bot_id").alias("id"),
        *[F.col(c).alias(f"__{c}") for c in ("name", "strategy", "status", "initial_holding", "account_id")],
        F.lit(True).alias("__applied"),
    )
    changed = F.col("__applied").isNotNull()
    cols = []
    for c in BOT_TABLE:
        if c in sets:
            cols.append(F.when(changed, sets[c]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, ts_lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return bots.join(renamed, "id", "left").select(*cols)


def update_bots(bots: DataFrame, accounts: DataFrame, changes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Apply ``op = 'update'``: replace name, strategy, initial holding and account link.

    Only the highest ``seq`` per bot applies; a change matches on id and owner.  A NULL
    link unlinks and a NULL initial holding becomes 0.  Rejected: no such bot
    ('not_found'), plus the reasons of :func:`insert_bots` except 'id_taken'; the bot's own
    current link and name never count against it.
    """
    updates, superseded = latest_per_target(changes.where(F.col("op") == "update"), ["bot_id", "user_id"])
    owners = bots.select(F.col("id").alias("bot_id"), "user_id", F.lit(True).alias("__match"))
    checked = (
        _with_link_verdicts(updates, accounts, bots)
        .join(owners, ["bot_id", "user_id"], "left")
        .join(_name_holders(bots), ["user_id", "name"], "left")
        .withColumn("__reason", _bot_reason(F.when(F.col("__match").isNull(), F.lit("not_found"))))
    )
    candidates = checked.where(F.col("__reason").isNull()).select(*changes.columns)
    applied, clashing = first_come(candidates, [["user_id", "name"], ["account_id"]])
    new_bots = _overlay_bots(
        bots,
        applied,
        {
            "name": F.col("__name"),
            "strategy": F.col("__strategy"),
            "initial_holding": F.coalesce(F.col("__initial_holding"), F.lit(0).cast("decimal(15,2)")),
            "account_id": F.col("__account_id"),
        },
        as_of,
    )
    rejects = _union([
        _rejects(superseded, "superseded"),
        _rejects(checked.where(F.col("__reason").isNotNull()), F.col("__reason")),
        _rejects(clashing, "taken_in_batch"),
    ])
    return new_bots, rejects


def set_bot_status(bots: DataFrame, changes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Apply ``op = 'status'``: any of STOPPED, RUNNING, PAUSED, ERROR may follow any other.

    Only the highest ``seq`` per bot applies; a change matches on id and owner.  Rejected:
    a status outside the four, compared case-sensitively ('bad_status'); no such bot
    ('not_found').
    """
    statuses, superseded = latest_per_target(changes.where(F.col("op") == "status"), ["bot_id", "user_id"])
    owners = bots.select(F.col("id").alias("bot_id"), "user_id", F.lit(True).alias("__match"))
    checked = statuses.join(owners, ["bot_id", "user_id"], "left").withColumn(
        "__reason",
        F.when(~F.coalesce(F.col("status").isin(*BOT_STATUSES), F.lit(False)), F.lit("bad_status"))
        .when(F.col("__match").isNull(), F.lit("not_found")),
    )
    applied = checked.where(F.col("__reason").isNull()).select(*changes.columns)
    new_bots = _overlay_bots(bots, applied, {"status": F.col("__status")}, as_of)
    rejects = _union([
        _rejects(superseded, "superseded"),
        _rejects(checked.where(F.col("__reason").isNotNull()), F.col("__reason")),
    ])
    return new_bots, rejects


def delete_bots(bots: DataFrame, changes: DataFrame) -> DataFrame:
    """Hard-delete bots matched by id and owner by ``op = 'delete'`` changes; frees their accounts."""
    keys = changes.where(F.col("op") == "delete").select(F.col("bot_id").alias("id"), "user_id")
    return bots.join(keys, ["id", "user_id"], "left_anti").select(*BOT_TABLE)
