"""Mixed batches of account changes, applied one at a time in ``seq`` order.

Each change sees what the earlier ones left.  Changes can only affect each other through a
shared account or a shared name of one owner, so the batch is split into groups linked by
these, and every group is walked in order.  An owner with many accounts is split likewise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import length_over, nonempty, ts_lit
from ledgerlens.operators.maintenance import ACCOUNT_TABLE, MAX_TEXT
from ledgerlens.sources.schemas import DEFAULT_BASE_URL
from ledgerlens.session import checkpoint_root

_SET = ["name", "api_key", "api_secret", "base_url", "is_active"]
_WALKED = pa.schema(
    [("id", pa.int64()), ("user_id", pa.int64()), *[(c, pa.string()) for c in _SET[:4]], ("is_active", pa.bool_()),
     ("inserted", pa.bool_()), ("seq", pa.int64()), ("op", pa.string()), ("reason", pa.string())]
)
_WALKED_DDL = (
    "id long, user_id long, name string, api_key string, api_secret string, base_url string, is_active boolean, "
    "inserted boolean, seq long, op string, reason string"
)


def _value_reason():
    """Why a change is refused for its own values; NULL when they are fine."""
    def absent(*cols):
        return F.greatest(*[F.col(c).isNull() for c in cols])

    def long(*cols):
        return F.greatest(*[length_over(F.col(c), MAX_TEXT) for c in cols])

    op, texts = F.col("op"), ("name", "api_key", "api_secret")
    empty = F.greatest(*[nonempty(F.col(c)).isNull() for c in texts])
    return (
        F.when(~F.coalesce(op.isin("create", "replace", "patch", "deactivate"), F.lit(False)), "bad_op")
        .when((op == "create") & (empty | F.col("account_id").isNull()), "missing_field")
        .when(F.col("account_id").isNull(), "not_found")
        .when((op == "replace") & absent(*texts), "missing_field")
        .when(op.isin("create", "replace") & long(*texts, "base_url"), "too_long")
        .when((op == "patch") & long("name", "base_url"), "too_long")
    )


def _groups(links: DataFrame) -> DataFrame:
    """``account_id, group``: accounts linked through names get the smallest id among them."""
    labels = links.select("account_id", F.col("account_id").alias("group")).distinct()
    while True:
        named = links.join(labels, "account_id").groupBy("user_id", "name").agg(F.min("group").alias("near"))
        nearest = links.join(named, ["user_id", "name"]).groupBy("account_id").agg(F.min("near").alias("near"))
        step = labels.join(nearest, "account_id", "left").select(
            "account_id", F.least("group", "near").alias("group"), (F.col("near") < F.col("group")).alias("moved")
        ).checkpoint()
        labels = step.select("account_id", "group")
        if step.where("moved").isEmpty():
            return labels


def _apply(change: dict, accounts: dict, names: dict) -> str | None:
    """Apply one change to a group's accounts; returns why it was refused, if it was."""
    user, target = change["user_id"], change["account_id"]
    if change["op"] == "create":
        match = accounts.get(names.get((user, change["name"]))) if user is not None else None
        if match and match["is_active"] is not False:
            return "conflict"
        if match:
            match.update({c: change[c] for c in ("api_key", "api_secret", "base_url")}, is_active=True, changed=True)
            return None
        if change["id_used"] or target in accounts:
            return "id_taken"
        host = DEFAULT_BASE_URL if change["base_url"] is None else change["base_url"]
        accounts[target] = {**change, "id": target, "base_url": host, "is_active": True, "inserted": True, "changed": True}
        names[user, change["name"]] = target
        return None
    account = accounts.get(target)
    if account is None or user is None or account["user_id"] != user or (change["op"] == "patch" and not account["is_active"]):
        return "not_found"
    if change["op"] == "deactivate":
        account.update(is_active=False, changed=True)
        return None
    values = {c: change[c] for c in ("name", "api_key", "api_secret", "base_url")}
    if change["op"] == "patch":
        values = {c: change[c] or account[c] for c in ("name", "base_url")}
    if names.get((user, values["name"]), target) != target:
        return "name_taken"
    names.pop((user, account["name"]), None)
    names[user, values["name"]] = target
    account.update(values, changed=True)
    return None


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Changed accounts and refused changes of rows sorted by group, stored accounts first."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: row["group"]):
        accounts, names, refused = {}, {}, []
        for row in group:
            if row["seq"] is None:
                accounts[row["account_id"]] = {**row, "id": row["account_id"], "inserted": False, "changed": False}
                names[row["user_id"], row["name"]] = row["account_id"]
            elif reason := _apply(row, accounts, names):
                refused.append({"seq": row["seq"], "op": row["op"], "reason": reason})
        changed = [{**account, "seq": None, "op": None} for account in accounts.values() if account["changed"]]
        yield pa.RecordBatch.from_pylist(changed + refused, _WALKED)


def apply_account_changes(accounts: DataFrame, changes: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Apply creations, replacements, patches and deactivations in the order of ``seq``.

    Values are set as by the operators for one kind of change.  Refused: any other ``op``
    ('bad_op'); missing or over-long values ('missing_field', 'too_long'); no account with
    that id and owner, or for a patch no active one ('not_found'); a creation whose name an
    active account holds ('conflict') or whose id is in use ('id_taken'); a new name that
    another account of the owner holds at that moment ('name_taken').
    """
    checkpoint_root(accounts.sparkSession)
    checked = changes.withColumn("reason", _value_reason())
    valid = checked.where("reason IS NULL").drop("reason")
    stored = accounts.withColumnRenamed("id", "account_id")
    # A change that keeps the name asks for none.
    name = F.when(F.col("op") == "patch", nonempty(F.col("name"))).when(F.col("op") != "deactivate", F.col("name"))
    asked = valid.select("account_id", "user_id", name.alias("name"))
    by_id = stored.join(asked, "account_id", "left_semi")
    by_name = stored.join(asked, ["user_id", "name"], "left_semi")
    named = by_id.unionByName(by_name).dropDuplicates(["account_id"])
    links = named.select("account_id", "user_id", "name").unionByName(asked).distinct()
    used = stored.select("account_id", F.lit(True).alias("id_used")).distinct()
    texts = ["account_id", "user_id", "name", "api_key", "api_secret", "base_url"]
    rows = named.select(*texts, "is_active", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("op"), F.lit(True).alias("id_used"))
    rows = rows.unionByName(valid.join(used, "account_id", "left").select(*texts, "seq", "op", "id_used"), allowMissingColumns=True)
    ordered = rows.join(_groups(links), "account_id").repartition("group").sortWithinPartitions("group", F.col("seq").asc_nulls_first())
    walked = ordered.mapInArrow(_walk, _WALKED_DDL).checkpoint()

    stamp = ts_lit(as_of)
    updates = walked.where("inserted = false").select("id", F.struct(*_SET).alias("new"))
    changed = F.col("new").isNotNull()
    values = {c: F.when(changed, F.col("new")[c]).otherwise(F.col(c)) for c in _SET} | {"updated_at": F.when(changed, stamp).otherwise(F.col("updated_at"))}
    kept = accounts.join(updates, "id", "left").select(*[values.get(c, F.col(c)).alias(c) for c in ACCOUNT_TABLE])
    fixed = {"margin_enabled": F.lit(False), "created_at": stamp, "updated_at": stamp}
    inserted = walked.where("inserted").select(*[fixed.get(c, F.col(c)).alias(c) for c in ACCOUNT_TABLE])
    refused = checked.where("reason IS NOT NULL").select("seq", "op", "reason")
    return kept.unionByName(inserted), refused.unionByName(walked.where("seq IS NOT NULL").select("seq", "op", "reason"))
