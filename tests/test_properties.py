"""Properties: partitioning does not matter, nothing is lost, upkeep is safe to repeat."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import balances, quality
from ledgerlens.plans import maintenance_jobs
from ledgerlens.sources import schemas
from ledgerlens.sources.history_table import open_history
from ledgerlens.sources.tables import read_table

UTC = dt.timezone.utc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_returns_ignore_input_partitioning(spark, sf_dir):
    users, accounts, history = (read_table(spark, sf_dir, n) for n in ("users", "accounts", "balance_history"))
    as_of = "2025-03-15 12:00:00"
    one = balances.period_returns(users, accounts, history.coalesce(1), as_of)
    many = balances.period_returns(users.repartition(5), accounts.repartition(3), history.repartition(13, "id"), as_of)
    assert _rows(one) == _rows(many)


def test_retention_removes_nothing_from_its_own_output(spark, sf_dir, tmp_path):
    first, second = ({r["table_name"]: r for r in maintenance_jobs.purge_expired_rows(spark, sf_dir, history_dir=str(tmp_path)).collect()} for _ in range(2))
    assert all(r["removed"] > 0 for r in first.values())
    for name in first:
        assert second[name]["removed"] == 0 and second[name]["kept"] == first[name]["kept"]


def test_delete_users_adds_no_orphans(spark, sf_dir, tmp_path):
    out = str(tmp_path / "deleted")
    counts = {r["table_name"]: r for r in maintenance_jobs.delete_users(spark, sf_dir, out_dir=out).collect()}
    before = {n: read_table(spark, sf_dir, n) for n in ("users", "accounts", "bots", "balance_history")}
    for name, df in before.items():
        assert counts[name]["kept"] + counts[name]["removed"] == df.count()
    after = {n: spark.read.parquet(os.path.join(out, n)) for n in before if n != "balance_history"}
    after["balance_history"] = open_history(spark, sf_dir, "balance_history", out).read()

    def orphans(tables):
        checks = [
            quality.orphan_references(tables["accounts"], "accounts", "user_id", tables["users"]),
            quality.orphan_references(tables["bots"], "bots", "user_id", tables["users"]),
            quality.orphan_references(tables["balance_history"], "balance_history", "account_id", tables["accounts"]),
        ]
        return {tuple(r)[:4] for c in checks for r in c.collect()}

    assert orphans(after) <= orphans(before)


# ------------------------------------------------------------- randomised returns

def _plain_returns(rows, active, owners, as_of):
    """Period returns per user, restated over Python lists of (id, account, value, time)."""
    visible = [r for r in rows if r[3] is None or r[3] <= as_of]
    dated = [r for r in visible if r[3] is not None]
    day_start = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=UTC)
    month_start = day_start.replace(day=1)
    year_start = month_start.replace(month=1)
    before_day = [r[3] for r in dated if r[3] < day_start]
    day = max(before_day).date() if before_day else None
    prev_month = (month_start - dt.timedelta(days=1)).replace(day=1)
    month = prev_month if any(r[3] < month_start for r in dated) else month_start
    before_year = [r[3] for r in dated if r[3] < year_start]
    year = dt.datetime(max(before_year).year, 1, 1, tzinfo=UTC) if before_year else year_start
    next_month = (month + dt.timedelta(days=32)).replace(day=1)
    next_year = year.replace(year=year.year + 1)

    def pick(cands, newest):
        if not cands:
            return Decimal(0)
        key = (lambda r: (r[3] is None, r[3] or day_start, r[1], r[0])) if newest else (lambda r: (r[3], r[0]))
        return (max if newest else min)(cands, key=key)[2]

    out = {}
    for user in set(owners.values()):
        total = daily = monthly = yearly = Decimal(0)
        for account in [a for a, u in owners.items() if u == user and active[a]]:
            mine = [r for r in visible if r[1] == account]
            total += pick([(i, 0, v, t) for i, _, v, t in mine], True)
            on_day = [r for r in mine if r[3] is not None and day is not None and r[3].date() == day]
            daily += max(on_day, key=lambda r: (r[3], r[0]))[2] if on_day else Decimal(0)
            monthly += pick([r for r in mine if r[3] is not None and month <= r[3] < next_month], False)
            yearly += pick([r for r in mine if r[3] is not None and year <= r[3] < next_year], False)
        out[user] = (total, total - daily, total - monthly, total - yearly)
    return out


_times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2023, 11, 25), max_value=dt.datetime(2024, 3, 5)).map(
        lambda t: t.replace(second=0, microsecond=0, minute=t.minute - t.minute % 30, tzinfo=UTC)
    ),
)
_history = st.lists(st.tuples(st.sampled_from([1, 2, 3, 4]), st.integers(-500, 500), _times), max_size=30)


@settings(max_examples=25, deadline=None)
@given(_history, st.sampled_from(["2024-01-01 00:00", "2024-01-15 06:00", "2024-03-01 12:00", "2024-03-04 00:00"]))
def test_returns_match_plain_statement(spark, history, as_of):
    rows = [(i + 1, a, Decimal(v).scaleb(-2), t) for i, (a, v, t) in enumerate(history)]
    owners = {1: 10, 2: 10, 3: 20, 4: 20}
    active = {1: True, 2: True, 3: False, 4: True}
    users = spark.createDataFrame([(u, "n", f"{u}@x.test", "h", None, None) for u in (10, 20, 30)], schemas.USERS)
    accounts = spark.createDataFrame([(a, u, f"a{a}", "k", "s", "", False, active[a], None, None) for a, u in owners.items()], schemas.ACCOUNTS)
    frame = spark.createDataFrame(rows, schemas.BALANCE_HISTORY)
    moment = dt.datetime.fromisoformat(as_of).replace(tzinfo=UTC)
    expected = _plain_returns(rows, active, owners, moment)
    expected[30] = (Decimal(0),) * 4
    got = {r["user_id"]: tuple(r)[1:] for r in balances.period_returns(users, accounts, frame, moment).collect()}
    assert got == expected
