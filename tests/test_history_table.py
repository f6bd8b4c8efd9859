"""History tables: appends, retention, deletion and compaction that touch only the files they must."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources.history_table import HistoryTable
from ledgerlens.sources.schemas import BALANCE_HISTORY


@pytest.fixture
def table(spark, tmp_path):
    """Made-up snapshots of 4 accounts over 5 days in 3 appends, one row without a time and one repeated row."""
    table = HistoryTable(spark, str(tmp_path / "balance_history"), BALANCE_HISTORY, "recorded_at")
    for part in range(3):
        rows = [(part * 100 + i, i % 4, i, dt.datetime(2025, 1, 1 + i % 5, 6 * part, 30)) for i in range(20)]
        rows += [(999, 9, 1, None), (1000, 1, 7, dt.datetime(2025, 1, 2, 12)), (1000, 1, 7, dt.datetime(2025, 1, 2, 12))] if part == 1 else []
        frame = spark.createDataFrame(rows, "id long, account_id long, total_balance_usd int, recorded_at timestamp")
        table.append(frame.withColumn("total_balance_usd", F.col("total_balance_usd").cast("decimal(15,2)")).coalesce(1))
    return table


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def _days(table):
    return {row["day"]: (row["rows"], row["count"]) for row in table.files().groupBy("day").agg(F.sum("rows").alias("rows"), F.count("*").alias("count")).collect()}


def _on_disk(table):
    return {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns for base, _, names in os.walk(f"{table.folder}/data") for name in names}


def test_retention_drops_days_and_writes_only_the_cutoff_day(table):
    before, rows, files = _on_disk(table), table.read().collect(), {row["path"]: row["day"] for row in table.files().collect()}
    table.expire("2025-01-03 06:00:00")
    cutoff = dt.datetime(2025, 1, 3, 6)
    expected = [row for row in rows if row["recorded_at"] is None or row["recorded_at"] >= cutoff]
    assert _rows(table.read()) == sorted(map(tuple, expected), key=repr)
    after = {row["path"]: row["day"] for row in table.files().collect()}
    assert {path for path, day in files.items() if day is None or day > dt.date(2025, 1, 3)} <= set(after)
    assert {day for path, day in after.items() if path not in files} == {dt.date(2025, 1, 3)}
    assert before.items() <= _on_disk(table).items()
    version = table.version()
    table.expire("2025-01-03 06:00:00")
    assert table.version() == version
    table.expire("2025-01-04")
    assert {row["path"] for row in table.files().collect()} < set(after)


def test_compaction_keeps_every_row_and_the_open_day(table):
    rows, days = _rows(table.read()), _days(table)
    reader = table.read()  # planned before the files are merged
    table.compact("2025-01-05")
    assert _rows(table.read()) == rows == _rows(reader)
    assert _days(table) == {day: (n, count if day in (None, dt.date(2025, 1, 5)) else 1) for day, (n, count) in days.items()}
    version = table.version()
    table.compact("2025-01-05")
    assert table.version() == version
    table.compact("2025-02-01", rows_per_file=5)
    assert _rows(table.read()) == rows and _days(table)[dt.date(2025, 1, 5)][1] <= 3


def test_deletion_leaves_files_without_the_keys(spark, table):
    files = {row["path"] for row in table.files().collect()}
    table.delete(spark.createDataFrame([(9,), (77,)], "account_id long"), "account_id")
    assert table.read().where("account_id = 9").isEmpty() and table.read().count() == 62
    assert len(files - {row["path"] for row in table.files().collect()}) == 1
    assert table.unlisted_files().count() == 1


def test_a_stopped_change_leaves_the_table_as_it_was(spark, table, monkeypatch):
    rows = _rows(table.read())
    monkeypatch.setattr(HistoryTable, "_publish", lambda *args, **options: (_ for _ in ()).throw(OSError("stopped")))
    for change in (lambda: table.compact("2025-01-05"), lambda: table.append(table.read()), lambda: table.expire("2025-01-03 06:00:00")):
        with pytest.raises(OSError):
            change()
        assert _rows(table.read()) == rows


def test_rows_since_a_version_are_read_alone(spark, table):
    """Merged files count as new only while they hold rows that are."""
    version = table.version()
    table.compact("2025-01-05")
    assert table.read(F.col("since") > version).isEmpty()
    late = table.read().where("id = 3")
    table.append(late)
    assert table.read(F.col("since") > version).count() == 1
    table.compact("2025-01-05")
    assert 1 <= table.read(F.col("since") > version).count() < 20


def test_empty_tables(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "none"), BALANCE_HISTORY, "recorded_at")
    table.compact("2025-01-01")
    table.expire("2025-01-01")
    assert table.read().count() == table.version() == table.unlisted_files().count() == 0
    table.append(table.read())
    assert table.read().columns == BALANCE_HISTORY.names and table.version() == 1
