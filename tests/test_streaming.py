"""Streams equal their batch statement, across micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators import balances
from ledgerlens.sources.schemas import API_RESPONSES
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import returns, snapshots

CATCH_UP = {"availableNow": True}
AS_OF = "2025-03-15 12:00:00"


def _land(table_file: str, folder: str, parts: int, first: int, last: int) -> None:
    """Copy slices ``first..last-1`` of ``parts`` landing-ordered slices of a table as files."""
    table = pq.read_table(table_file)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def location(data_root):
    return os.path.join(data_root, "sf0.01")


def _interleave(table_file: str, folder: str, parts: int) -> None:
    """Deal a table's rows round to ``parts`` files, so that no file follows landing order."""
    table = pq.read_table(table_file)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.take(list(range(i, table.num_rows, parts))), os.path.join(folder, f"part-{i:03d}.parquet"))


def _reply(id, endpoint, at, body, status=200):
    return (id, endpoint, 1 if endpoint == "margin" else None, "https://host", dt.datetime.fromisoformat(at), status, body, dt.datetime.fromisoformat(at))


def test_better_price_landing_later_and_batches_without_rejects_or_ticks(spark, tmp_path):
    """Made-up replies, one file and micro-batch each: the 12:29 price lands after the 12:30 reply."""
    margin = '{"totalAssetOfBtc": "1.0", "totalLiabilityOfBtc": "0.0"}'
    replies = [
        _reply(1, "price", "2025-01-01T12:00:00", '{"symbol": "BTCUSDT", "price": "100.0"}'),
        _reply(3, "margin", "2025-01-01T12:30:00", margin),
        _reply(2, "price", "2025-01-01T12:29:00", '{"symbol": "BTCUSDT", "price": "200.0"}'),
        _reply(3, "margin", "2025-01-01T12:30:00", margin),
        _reply(4, "margin", "2025-01-01T12:31:00", "", 500),
    ]
    accounts = spark.createDataFrame([(1, 7, "main", True)], "id long, user_id long, name string, is_active boolean")
    source, out = str(tmp_path / "src"), str(tmp_path / "out")
    for reply in replies:
        spark.createDataFrame([reply], API_RESPONSES).coalesce(1).write.mode("append").parquet(source)
        snapshots.snapshot_stream(spark, source, lambda: accounts, out, str(tmp_path / "ckpt"), 3600, CATCH_UP).awaitTermination()
    rows = snapshots.stored_snapshots(spark, out).collect()
    assert [(row["id"], float(row["total_balance_usd"])) for row in rows] == [(3, 200.0)]
    assert [(row["id"], row["reason"]) for row in snapshots.stored_rejects(spark, out).collect()] == [(4, "http_500")]


def test_small_files_share_a_micro_batch(spark, location, tmp_path, monkeypatch):
    """Each micro-batch has a fixed cost, so their number follows the bytes that landed, not the files."""
    source, batches = str(tmp_path / "src"), []
    _land(os.path.join(location, "api_responses.parquet"), source, 40, 0, 40)
    for limit in (snapshots.BATCH_BYTES, 1 << 17):
        monkeypatch.setattr(snapshots, "BATCH_BYTES", limit)
        query = snapshots.replies_stream(spark, source).writeStream.foreachBatch(lambda batch, batch_id: batches.append(batch.count()))
        query.option("checkpointLocation", str(tmp_path / str(limit))).trigger(**CATCH_UP).start().awaitTermination()
    total = pq.read_table(source).num_rows
    assert batches[0] == total and len(batches) > 3 and sum(batches[1:]) == total


def test_baselines_are_read_once_a_day(spark, location, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "BATCH_BYTES", 1 << 17)  # several micro-batches
    source, calls = str(tmp_path / "src"), []
    _land(os.path.join(location, "api_responses.parquet"), source, 40, 0, 40)
    marks = balances.account_marks
    monkeypatch.setattr(balances, "account_marks", lambda *args, **options: calls.append(1) or marks(*args, **options))

    def tables():
        return {n: read_table(spark, location, n) for n in ("users", "accounts", "balance_history")}

    returns.returns_stream(spark, source, tables, str(tmp_path / "out"), str(tmp_path / "ckpt"), lambda: AS_OF, 3600, CATCH_UP).awaitTermination()
    assert len(calls) == 1
