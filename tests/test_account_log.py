"""Mixed account changes: order matters, and splitting the batch changes nothing."""

import random

from ledgerlens.operators.account_log import apply_account_changes
from ledgerlens.sources import schemas

AS_OF = "2025-03-31 23:59:59"


def _run(spark, accounts, changes):
    stored = spark.createDataFrame([(i, u, n, "k", "s", "h", None, active, None, None) for i, u, n, active in accounts], schemas.ACCOUNTS)
    batch = spark.createDataFrame([(seq, op, i, u, n, "k2", "s2", None, None) for seq, op, i, u, n in changes], schemas.ACCOUNT_CHANGES)
    table, rejects = apply_account_changes(stored, batch, AS_OF)
    return {r["id"]: (r["user_id"], r["name"], r["is_active"]) for r in table.collect()}, {r["seq"]: r["reason"] for r in rejects.collect()}


def test_each_change_sees_the_earlier_ones(spark):
    accounts = [(1, 7, "a", True), (2, 7, "b", True), (3, 8, "a", False)]
    changes = [
        (1, "patch", 1, 7, "b"),       # held by account 2
        (2, "replace", 2, 7, "c"),     # frees b
        (3, "patch", 1, 7, "b"),
        (4, "create", 10, 7, "a"),     # free by now
        (5, "create", 10, 8, "z"),     # id in use by now
        (6, "deactivate", 10, 7, None),
        (7, "patch", 10, 7, "q"),      # not active
        (8, "create", 11, 7, "a"),     # revives account 10
        (9, "create", 12, 8, "a"),     # revives account 3
        (10, "deactivate", 3, 7, None),
        (11, "close", 1, 7, None),
        (12, "create", None, 7, "n"),
    ]
    table, rejects = _run(spark, accounts, changes)
    assert table == {1: (7, "b", True), 2: (7, "c", True), 3: (8, "a", True), 10: (7, "a", True)}
    assert rejects == {1: "name_taken", 5: "id_taken", 7: "not_found", 10: "not_found", 11: "bad_op", 12: "missing_field"}


def test_random_batches_equal_a_plain_walk(spark):
    draw = random.Random(3)
    accounts = [(i, i % 5, f"n{i // 5}", draw.choice([True, False, None])) for i in range(40)]
    ops = ["create", "replace", "patch", "deactivate"]
    changes = [(seq, draw.choice(ops), draw.randrange(80), draw.randrange(5), f"n{draw.randrange(30)}") for seq in range(300)]
    held, refused = {i: [u, n, active] for i, u, n, active in accounts}, set()
    for seq, op, target, user, name in changes:
        holder = next((i for i, (u, n, _) in held.items() if (u, n) == (user, name)), None)
        account = held.get(target)
        if op == "create" and holder is not None and held[holder][2] is False:
            held[holder][2] = True
        elif op == "create" and holder is None and account is None:
            held[target] = [user, name, True]
        elif op == "deactivate" and account and account[0] == user:
            account[2] = False
        elif op in ("replace", "patch") and account and account[0] == user and holder in (None, target) and (op == "replace" or account[2]):
            account[1] = name
        else:
            refused.add(seq)
    table, rejects = _run(spark, accounts, changes)
    assert table == {i: tuple(values) for i, values in held.items()}
    assert set(rejects) == refused
