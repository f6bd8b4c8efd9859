"""Data quality: row rules, key and reference checks, and bot account links.

Row rules mirror the stored tables' constraints (NOT NULL, length limits, CHECKs) plus the
non-empty rules the application enforces; a NULL passes every CHECK.  Rules the browser
forms apply (email shape, blank account fields) are reported as warnings.  Every input
row ends up either valid or quarantined, never dropped.

Key checks count rows per key value with partial aggregation; ids of the growing tables go
through bitmaps first, which are far smaller than the ids.  Reference checks
aggregate the child table by reference value before the anti join to the parent, so the
big fact tables are shuffled once and only as distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import length_over

BOT_STATUSES = ("STOPPED", "RUNNING", "PAUSED", "ERROR")
MAX_TEXT = 255

# White space as browsers' JavaScript defines it (used by its trim() and \s).
JS_SPACE = r"\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
EMAIL_SHAPE = rf"^[^{JS_SPACE}@]+@[^{JS_SPACE}@]+\.[^{JS_SPACE}@]+\z"
BLANK = rf"^[{JS_SPACE}]*\z"

# Per table: (NOT NULL columns, length-limited columns, non-empty columns).
_RULES = {
    "users": (("id", "name", "email", "password_hash"), ("name", "email", "password_hash"), ("name", "email")),
    "accounts": (("id", "user_id", "name", "api_key", "api_secret"), ("name", "api_key", "api_secret", "base_url"), ()),
    "bots": (("id", "user_id", "name", "strategy"), ("name", "strategy", "status"), ("name", "strategy")),
}


def _codes(checks: list[tuple[Column, str]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]), lambda c: c.isNotNull())


def row_issues(df: DataFrame, table: str) -> DataFrame:
    """Add ``reasons`` (errors) and ``warnings``: arrays of codes in rule order."""
    not_null, limited, non_empty = _RULES[table]
    errors = [(F.col(c).isNull(), f"null:{c}") for c in not_null]
    errors += [(length_over(F.col(c), MAX_TEXT), f"too_long:{c}") for c in limited]
    errors += [(F.coalesce(F.col(c) == F.lit(""), F.lit(False)), f"empty:{c}") for c in non_empty]
    warnings: list[tuple[Column, str]] = []
    if table == "bots":
        errors += [
            (F.coalesce((F.col("win_rate") < 0) | (F.col("win_rate") > 100), F.lit(False)), "check:win_rate"),
            (F.coalesce(F.col("profit_factor") < 0, F.lit(False)), "check:profit_factor"),
            (F.coalesce(~F.col("status").isin(*BOT_STATUSES), F.lit(False)), "check:status"),
        ]
    if table == "users":
        warnings.append((F.coalesce(~F.col("email").rlike(EMAIL_SHAPE), F.lit(False)), "email_shape"))
    if table == "accounts":
        warnings += [(F.coalesce(F.col(c).rlike(BLANK), F.lit(False)), f"empty:{c}") for c in ("name", "api_key", "api_secret")]
    return df.withColumn("reasons", _codes(errors)).withColumn("warnings", _codes(warnings))


def validate_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split ``df`` into ``(valid, quarantined, report)``.

    ``valid`` keeps the table's columns (warnings allowed); ``quarantined`` adds the
    ``reasons``; ``report`` has ``table_name, id, reasons, warnings`` for every row with
    at least one error or warning.
    """
    columns = df.columns
    checked = row_issues(df, table)
    has_error = F.size("reasons") > 0
    valid = checked.where(~has_error).select(*columns)
    quarantined = checked.where(has_error).select(*columns, "reasons")
    report = checked.where(has_error | (F.size("warnings") > 0)).select(
        F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"), "reasons", "warnings"
    )
    return valid, quarantined, report


def _as_text(cols: list[str]) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Values of ``cols`` (all non-null) held by more than one row, with the row count."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (
        df.where(present)
        .groupBy(*cols)
        .count()
        .where(F.col("count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(cols)).alias("column"),
            F.lit("duplicate").alias("kind"),
            _as_text(cols).alias("value"),
            F.col("count").alias("rows"),
        )
    )


def duplicate_ids(df: DataFrame, table: str, col: str = "id") -> DataFrame:
    """The rows of :func:`duplicate_keys` for a large table whose whole-number ids were counted up.

    Each run of neighbouring ids becomes a bitmap.  Only runs with more rows than bits hold a
    repeated id, and only their ids are shuffled and grouped.  Right for any ids, but meant for
    tables stored roughly in the order of their ids: a task makes one bitmap of 4 kB for every
    run that it meets.
    """
    ids = df.where(F.col(col).isNotNull()).select(col)
    different = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(col)))
    runs = ids.groupBy(F.bitmap_bucket_number(col).alias("run")).agg(F.count("*").alias("n"), different.alias("different"))
    crowded = runs.where("n > different").select("run")
    return duplicate_keys(ids.withColumn("run", F.bitmap_bucket_number(col)).join(crowded, "run", "left_semi"), table, [col])


def orphan_references(child: DataFrame, table: str, ref: str, parent: DataFrame, key: str = "id") -> DataFrame:
    """Non-null values of ``child.ref`` missing from ``parent.key``, with their row counts."""
    counts = child.where(F.col(ref).isNotNull()).groupBy(ref).count()
    parents = parent.select(F.col(key).alias(ref))
    return counts.join(parents, ref, "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(ref).alias("column"),
        F.lit("orphan").alias("kind"),
        F.col(ref).cast("string").alias("value"),
        F.col("count").alias("rows"),
    )


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary and unique keys and orphaned references across the stored tables.

    ``tables`` maps names (users, accounts, bots, balance_history, webhook_logs,
    positions) to DataFrames.  No violation gives no rows.  Many bots may have a NULL
    account link.
    """
    users, accounts, bots = tables["users"], tables["accounts"], tables["bots"]
    checks = [
        duplicate_keys(users, "users", ["id"]),
        duplicate_keys(users, "users", ["email"]),
        duplicate_keys(accounts, "accounts", ["id"]),
        duplicate_keys(accounts, "accounts", ["user_id", "name"]),
        duplicate_keys(bots, "bots", ["id"]),
        duplicate_keys(bots, "bots", ["user_id", "name"]),
        duplicate_keys(bots, "bots", ["account_id"]),
        duplicate_ids(tables["balance_history"], "balance_history"),
        duplicate_ids(tables["webhook_logs"], "webhook_logs"),
        duplicate_ids(tables["positions"], "positions"),
        orphan_references(accounts, "accounts", "user_id", users),
        orphan_references(bots, "bots", "user_id", users),
        orphan_references(bots, "bots", "account_id", accounts),
        orphan_references(tables["balance_history"], "balance_history", "account_id", accounts),
        orphan_references(tables["positions"], "positions", "bot_id", bots),
    ]
    return reduce(DataFrame.unionByName, checks)


def check_bot_links(changes: DataFrame, accounts: DataFrame, bots: DataFrame) -> DataFrame:
    """Verdict on the account link of each bot creation or update.

    'ok' without a link; 'not_found' unless an active account with that id belongs to the
    change's user; 'conflict' when a stored bot other than the changed one holds the
    account; else 'ok'.  Only links stored before the batch count.  Per linked account the
    stored bots are reduced to their smallest and largest id, so the check never pairs
    bots with each other.
    """
    requested = changes.where(F.col("op").isin("create", "update")).select("seq", "bot_id", "user_id", "account_id")
    owned = accounts.where(F.col("is_active")).select(
        F.col("id").alias("account_id"), "user_id", F.lit(True).alias("found")
    )
    holders = (
        bots.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("id").alias("first_holder"), F.max("id").alias("last_holder"))
    )
    other_holder = (F.col("first_holder") != F.col("bot_id")) | (F.col("last_holder") != F.col("bot_id"))
    verdict = (
        F.when(F.col("account_id").isNull(), F.lit("ok"))
        .when(F.col("found").isNull(), F.lit("not_found"))
        .when(F.coalesce(other_holder, F.lit(False)), F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    return (
        requested.join(owned, ["account_id", "user_id"], "left")
        .join(holders, "account_id", "left")
        .select("seq", "bot_id", "account_id", verdict.alias("verdict"))
    )
