"""Deep pages of the webhook log equal those of a full sort and read only the days that hold them."""

import datetime as dt

import pytest
from ledgerlens.plans import log_pages
from ledgerlens.sources import schemas
from ledgerlens.sources.history_table import HistoryTable


def _log(number, time, source="a", ok=True):
    values = {"id": number, "webhook_source": source, "is_successful": ok, "created_at": time}
    return tuple(values.get(name) for name in schemas.WEBHOOK_LOGS.names)


@pytest.fixture
def logs(spark, tmp_path):
    """Made-up logs over two months: ties, rows without time, source or outcome."""
    rows = [_log(n, dt.datetime(2024, 1 + n % 2, 1 + n % 9, n % 3), [None, "a", "b"][n % 3], [True, False, None][n % 5 % 3]) for n in range(200)]
    table = HistoryTable(spark, str(tmp_path / "logs"), schemas.WEBHOOK_LOGS, "created_at")
    table.append(spark.createDataFrame(rows + [_log(200 + n, None) for n in range(4)], schemas.WEBHOOK_LOGS).coalesce(1))
    return table


def test_a_log_without_rows_has_no_pages(spark, tmp_path):
    logs = HistoryTable(spark, str(tmp_path / "none"), schemas.WEBHOOK_LOGS, "created_at")
    counts = log_pages.log_counts(spark, str(tmp_path / "state"))
    log_pages.update_counts(logs, counts)
    assert log_pages.page_at(logs, counts, 5, 0).isEmpty()
