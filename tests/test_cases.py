"""Hand-worked cases on small rows built here, including the edge cases the rules single out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import balances, entities, maintenance, quality
from ledgerlens.sources import schemas
from ledgerlens.sources.history_table import HistoryTable

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


# ----------------------------------------------------------------- returns case

@pytest.fixture(scope="module")
def returns_tables(spark):
    users = frame(spark, schemas.USERS, [(i, f"user {i}", f"u{i}@example.test", "h", None, None) for i in (1, 2, 3)])
    accounts = frame(
        spark,
        schemas.ACCOUNTS,
        [
            (10, 1, "main", "k", "s", "", False, True, None, None),
            (11, 1, "side", "k", "s", "", False, True, None, None),
            (12, 1, "old", "k", "s", "", False, False, None, None),
            (20, 2, "only", "k", "s", "", False, True, None, None),
        ],
    )
    rows = [
        (1, 10, "100.00", "2023-03-01 00:00"),
        (2, 10, "150.00", "2023-12-31 23:59"),
        (3, 10, "200.00", "2024-02-01 00:00"),
        (4, 10, "210.00", "2024-02-29 12:00"),
        (5, 11, "50.00", "2024-02-10 08:00"),
        (6, 10, "300.00", "2024-03-14 09:00"),
        (7, 10, "310.00", "2024-03-14 23:59"),
        (8, 10, "311.00", "2024-03-14 23:59"),
        (9, 20, "-20.00", "2024-03-13 10:00"),
        (10, 10, "330.00", "2024-03-15 08:00"),
        (11, 12, "999.00", "2024-03-16 10:00"),
    ]
    history = frame(spark, schemas.BALANCE_HISTORY, [(i, a, Decimal(v), ts(t)) for i, a, v, t in rows])
    return users, accounts, history


@pytest.mark.parametrize(
    "as_of, anchors, total, day, month, year",
    [
        ("2024-03-15 12:00", ("2024-03-14", "2024-02-01", "2023-01-01"), "380.00", "311.00", "250.00", "100.00"),
        ("2024-03-17 12:00", ("2024-03-16", "2024-02-01", "2023-01-01"), "380.00", "0.00", "250.00", "100.00"),
        ("2024-05-10 12:00", ("2024-03-16", "2024-04-01", "2023-01-01"), "380.00", "0.00", "0.00", "100.00"),
        ("2026-01-05 12:00", ("2024-03-16", "2025-12-01", "2024-01-01"), "380.00", "0.00", "0.00", "250.00"),
        ("2023-03-01 12:00", (None, "2023-03-01", "2023-01-01"), "100.00", "0.00", "100.00", "100.00"),
    ],
)
def test_returns_case(returns_tables, as_of, anchors, total, day, month, year):
    users, accounts, history = returns_tables
    row = balances.period_anchors(history, as_of).first()
    expected = tuple(None if a is None else dt.date.fromisoformat(a) for a in anchors)
    assert (row["day_anchor"], row["month_anchor"], row["year_anchor"]) == expected
    report = {r["user_id"]: r for r in balances.period_returns(users, accounts, history, as_of).collect()}
    user = report[1]
    assert user["total_balance_usd"] == Decimal(total)
    assert user["daily_return"] == Decimal(total) - Decimal(day)
    assert user["monthly_return"] == Decimal(total) - Decimal(month)
    assert user["yearly_return"] == Decimal(total) - Decimal(year)


def test_other_users_at_first_date(returns_tables):
    users, accounts, history = returns_tables
    report = {r["user_id"]: r for r in balances.period_returns(users, accounts, history, "2024-03-15 12:00").collect()}
    assert tuple(report[2])[1:] == (Decimal("-20.00"),) * 4
    assert tuple(report[3])[1:] == (Decimal("0.00"),) * 4


def test_latest_snapshot_prefers_null_time_then_larger_id(spark):
    history = frame(
        spark,
        schemas.BALANCE_HISTORY,
        [(1, 5, Decimal("1"), ts("2024-01-01 00:00")), (2, 5, Decimal("2"), None), (3, 5, Decimal("3"), None),
         (4, 6, Decimal("4"), ts("2024-01-02 00:00")), (5, 6, Decimal("5"), ts("2024-01-02 00:00")),
         (6, 6, Decimal("6"), ts("2030-01-01 00:00"))],
    )
    got = {r["account_id"]: r["id"] for r in balances.latest_balances(history, "2025-01-01").collect()}
    assert got == {5: 3, 6: 5}


# ------------------------------------------------------------------ valuation

def _replies(spark, rows):
    return frame(spark, schemas.API_RESPONSES, rows)


def _margin(id_, assets, liabilities, at, status=200, account=1):
    body = f'{{"totalAssetOfBtc":"{assets}","totalLiabilityOfBtc":"{liabilities}","userAssets":[]}}'
    return (id_, "margin", account, "https://h", ts(at), status, body, ts(at))


def _price(id_, price, at, symbol="BTCUSDT", base="https://h"):
    return (id_, "price", None, base, ts(at), 200, f'{{"symbol":"{symbol}","price":"{price}"}}', ts(at))


# ----------------------------------------------------------- reports and checks

def test_account_status_and_bot_pnl(spark):
    accounts = frame(spark, schemas.ACCOUNTS, [(1, 1, "a", "k", "s", "", False, True, None, None)])
    bots = frame(spark, schemas.BOTS, [(7, 1, "b", "grid", "STOPPED", None, None, None, Decimal("100"), None, 1, None, None)])
    assert entities.accounts_with_status(accounts, bots).first()["account_active"] is True
    assert entities.bot_stats(bots, accounts).first()["pnl"] == Decimal("-100.00")


def test_win_rate_check_lets_null_pass(spark):
    bots = frame(
        spark,
        schemas.BOTS,
        [(i, 1, f"b{i}", "grid", "STOPPED", rate, None, None, None, None, None, None, None)
         for i, rate in ((1, None), (2, Decimal("100")), (3, Decimal("-0.01")))],
    )
    _, quarantined, report = quality.validate_rows(bots, "bots")
    assert [r["id"] for r in quarantined.collect()] == [3]
    assert [tuple(r["reasons"]) for r in report.collect()] == [("check:win_rate",)]


# ----------------------------------------------------------------- request cleaning

def _request(id_, headers, raw_query="", remote="192.0.2.9:4000", length=2, body="{}"):
    return (id_, ts("2024-01-01 00:00"), "src", "POST", "/hook", raw_query, headers, remote, length, body, None, ts("2024-01-01 00:00"))


# ----------------------------------------------------------------------- upkeep

def test_revival_keeps_id_and_history(spark):
    accounts = frame(spark, schemas.ACCOUNTS, [(5, 1, "main", "old-key", "old-secret", "", False, False, ts("2022-01-01 00:00"), None)])
    changes = frame(spark, schemas.ACCOUNT_CHANGES, [(1, "create", 99, 1, "main", "new-key", "new-secret", None, ts("2025-03-30 00:00"))])
    table, rejects = maintenance.upsert_accounts(accounts, changes, "2025-03-31 23:59:59")
    rows = table.collect()
    assert [(r["id"], r["is_active"], r["api_key"], r["created_at"]) for r in rows] == [(5, True, "new-key", dt.datetime(2022, 1, 1))]
    assert rejects.count() == 0


def test_bot_update_keeping_a_deactivated_link_is_refused(spark):
    accounts = frame(spark, schemas.ACCOUNTS, [(5, 1, "main", "k", "s", "", False, False, None, None)])
    bots = frame(spark, schemas.BOTS, [(7, 1, "b", "grid", "RUNNING", None, None, None, None, None, 5, None, None)])
    changes = frame(spark, schemas.BOT_CHANGES, [(1, "update", 7, 1, "b", "grid", None, None, 5, ts("2025-03-30 00:00"))])
    _, rejects = maintenance.update_bots(bots, accounts, changes, "2025-03-31 23:59:59")
    assert [r["reason"] for r in rejects.collect()] == ["account_not_found"]


def test_retention_keeps_cutoff_instant_and_null_times(spark, tmp_path):
    history = frame(
        spark,
        schemas.BALANCE_HISTORY,
        [(1, 1, Decimal("1"), ts("2024-09-30 23:59:59")), (2, 1, Decimal("1"), ts("2024-10-01 00:00")), (3, 1, Decimal("1"), None)],
    )
    table = HistoryTable(spark, str(tmp_path), schemas.BALANCE_HISTORY, "recorded_at")
    table.append(history)
    for _ in range(2):
        table.expire("2024-10-01 00:00:00")
        assert sorted(r["id"] for r in table.read().collect()) == [2, 3]


def test_first_come_walks_chains_in_seq_order(spark):
    changes = frame(
        spark,
        schemas.USER_CHANGES,
        [(1, "create", 10, "a", "a@x.test", "h", None),
         (2, "create", 10, "b", "b@x.test", "h", None),
         (3, "create", 11, "c", "b@x.test", "h", None)],
    )
    users = frame(spark, schemas.USERS, [])
    table, rejects = maintenance.insert_users(users, changes, "2025-03-31 23:59:59")
    assert sorted(r["id"] for r in table.collect()) == [10, 11]
    assert [r["seq"] for r in rejects.collect()] == [2]


@pytest.mark.parametrize("as_of", ["2024-03-15 12:00", "2024-03-17 12:00", "2024-05-10 12:00", "2026-01-05 12:00", "2023-03-01 12:00", "2023-03-01 00:00", "2022-01-01 00:00"])
def test_probed_anchors_equal_the_aggregate(returns_tables, as_of):
    _, _, history = returns_tables
    row = balances.period_anchors(history, as_of).first()
    probed = balances.resolve_anchors(history, as_of)
    assert (probed.day, probed.month, probed.year) == (row["day_anchor"], row["month_anchor"], row["year_anchor"])


def test_email_ending_in_a_newline_gets_a_warning(spark):
    from ledgerlens.operators.quality import row_issues

    rows = [(1, "a", "a@b.c", "x"), (2, "b", "a@b.c\n", "x")]
    issues = row_issues(spark.createDataFrame(rows, "id long, name string, email string, password_hash string"), "users")
    assert [row["warnings"] for row in issues.orderBy("id").collect()] == [[], ["email_shape"]]


def test_a_strangers_status_change_displaces_none(spark):
    from ledgerlens.operators import maintenance
    from ledgerlens.sources.schemas import TABLES

    empty = {field.name: None for field in TABLES["bots"]}
    bots = spark.createDataFrame([{**empty, "id": 1, "user_id": 7, "status": "STOPPED"}], TABLES["bots"])
    blank = {field.name: None for field in TABLES["bot_changes"]}
    changes = [{**blank, "seq": seq, "op": "status", "bot_id": 1, "user_id": user, "status": status} for seq, user, status in ((1, 7, "RUNNING"), (2, 99, "ERROR"))]
    after, _ = maintenance.set_bot_status(bots, spark.createDataFrame(changes, TABLES["bot_changes"]), "2025-03-31 23:59:59")
    assert after.first()["status"] == "RUNNING"


def test_a_bot_of_an_unknown_user_is_refused(spark):
    users = frame(spark, schemas.USERS, [(1, "u", "u@example.test", "h", None, None)])
    changes = frame(
        spark,
        schemas.BOT_CHANGES,
        [(seq, "create", 10 + seq, user, "b", "grid", None, None, None, ts("2025-03-30 00:00")) for seq, user in ((1, 1), (2, 9), (3, None))],
    )
    bots, accounts = frame(spark, schemas.BOTS, []), frame(spark, schemas.ACCOUNTS, [])
    table, rejects = maintenance.insert_bots(bots, accounts, users, changes, "2025-03-31 23:59:59")
    assert [r["id"] for r in table.collect()] == [11]
    assert {r["seq"]: r["reason"] for r in rejects.collect()} == {2: "user_not_found", 3: "user_not_found"}
