"""Upkeep of the history tables: jobs that can be repeated, and summaries that take in new rows only."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import balances
from ledgerlens.plans import summary_jobs
from ledgerlens.sources import schemas
from ledgerlens.sources.history_table import HistoryTable
from ledgerlens.sources.tables import read_table


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def _plain_equity(rows, owners):
    """Equity per user and day, restated over lists of (id, account, value, time)."""
    closes = {}
    for row in sorted((r for r in rows if r[3]), key=lambda r: (r[3], r[0])):
        closes[row[1], row[3].date()] = row[2]
    found = []
    for user in set(owners.values()):
        mine, before = {}, None
        for day in sorted({day for account, day in closes if owners.get(account) == user}):
            mine |= {account: value for (account, of), value in closes.items() if of == day and owners.get(account) == user}
            total = sum(mine.values())
            found.append((user, day, total, None if before is None else total - before))
            before = total
    return sorted(found, key=repr)


@pytest.fixture
def snapshots():
    """Made-up snapshots: late ones, ties in time, a month without any, one without a time."""
    rows = [(i, i % 5, Decimal(i * 7 % 50) - 9, dt.datetime(2024, 1 + i * i % 3, 1 + i * 3 % 20, i % 24)) for i in range(60)]
    rows += [(60 + i, i % 5, Decimal(i), dt.datetime(2024, 6, 1 + i % 3)) for i in range(12)]
    return rows + [(80, 1, Decimal(5), None), (81, 2, Decimal(77), dt.datetime(2024, 1, 5, 3)), (82, 9, Decimal(3), dt.datetime(2024, 2, 5))]


@pytest.mark.parametrize("cuts", [(), (40,), (30, 62, 80), (72, 81)])
def test_equity_does_not_depend_on_how_snapshots_arrive(spark, tmp_path, snapshots, cuts):
    def accounts(*active):
        return spark.createDataFrame([(a, a % 2, "n", a in active) for a in range(6)], "id long, user_id long, name string, is_active boolean")

    source = HistoryTable(spark, str(tmp_path / "source"), schemas.BALANCE_HISTORY, "recorded_at")
    state = str(tmp_path / "state")
    for first, end in zip((0, *cuts), (*cuts, 99)):
        source.append(spark.createDataFrame([row for row in snapshots if first <= row[0] < end], schemas.BALANCE_HISTORY))
        summary_jobs.update_summaries(source, accounts(0, 1, 2, 3), state)
    equity = summary_jobs._table(spark, state, "equity")
    assert _rows(equity.read()) == _plain_equity(snapshots, {a: a % 2 for a in range(4)})
    version = equity.version()
    summary_jobs.update_summaries(source, accounts(0, 1, 2, 3), state)
    assert equity.version() == version
    summary_jobs.update_summaries(source, accounts(1, 2, 4), state)
    assert _rows(equity.read()) == _plain_equity(snapshots, {a: a % 2 for a in (1, 2, 4)})


def test_returns_from_summaries_equal_those_from_the_history(spark, sf_dir, tmp_path, monkeypatch):
    """The second run reads only the files that hold new snapshots."""
    history, read = read_table(spark, sf_dir, "balance_history"), []
    middle = history.approxQuantile("id", [0.99], 0.001)[0]
    source = HistoryTable(spark, str(tmp_path / "history" / "balance_history"), schemas.BALANCE_HISTORY, "recorded_at")
    rows_of = HistoryTable._rows_of
    monkeypatch.setattr(HistoryTable, "_rows_of", lambda table, paths: read.append((table.folder, len(paths))) or rows_of(table, paths))
    for part in (F.col("id") <= middle, F.col("id") > middle):
        source.append(history.where(part).coalesce(1))
        read.clear()
        summary_jobs.maintain_user_equity(spark, sf_dir, str(tmp_path / "history"), str(tmp_path / "state"))
    assert sum(n for folder, n in read if folder == source.folder) < source.files().count() / 4
    users, accounts = (read_table(spark, sf_dir, name) for name in ("users", "accounts"))
    expected = balances.period_returns(users, accounts, history, "2025-04-01")
    assert _rows(summary_jobs.summary_returns(spark, sf_dir, "2025-04-01", str(tmp_path / "state"))) == _rows(expected)
