"""Balance reports as jobs: read the stored tables from a location, run one operator.

Each job takes ``(spark, location)`` plus keyword parameters and returns a lazy
DataFrame.  ``location`` is the folder holding ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import balances as ops
from ledgerlens.operators import metrics
from ledgerlens.plans.defaults import REPORT_AS_OF, RECENT_K, RECENT_SINCE
from ledgerlens.session import use_utc, work_dir
from ledgerlens.sources.sinks import export_report
from ledgerlens.sources.tables import read_table


def _tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, location, name) for name in names]


def period_anchors(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The global day, month and year periods whose balances serve as return baselines at ``as_of``."""
    (balances,) = _tables(spark, location, "balance_history")
    return ops.period_anchors(balances, as_of)


def latest_balances(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The newest snapshot of every account, active or not, at ``as_of``."""
    (balances,) = _tables(spark, location, "balance_history")
    return ops.latest_balances(balances, as_of)


def total_balance(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per user, the sum of every active account's latest snapshot, however old."""
    users, accounts, balances = _tables(spark, location, "users", "accounts", "balance_history")
    return ops.total_balance(users, accounts, balances, as_of)


def day_close(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Last snapshot of each active account on the latest complete day with data."""
    accounts, balances = _tables(spark, location, "accounts", "balance_history")
    return ops.day_close(balances, accounts, as_of)


def month_open(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """First snapshot of each active account in the baseline month."""
    accounts, balances = _tables(spark, location, "accounts", "balance_history")
    return ops.month_open(balances, accounts, as_of)


def year_open(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """First snapshot of each active account in the baseline year."""
    accounts, balances = _tables(spark, location, "accounts", "balance_history")
    return ops.year_open(balances, accounts, as_of)


def day_baseline(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per user, the sum of active accounts' closing snapshots on the baseline day."""
    users, accounts, balances = _tables(spark, location, "users", "accounts", "balance_history")
    return ops.day_baseline(users, accounts, balances, as_of)


def month_baseline(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per user, the sum of active accounts' first snapshots in the baseline month."""
    users, accounts, balances = _tables(spark, location, "users", "accounts", "balance_history")
    return ops.month_baseline(users, accounts, balances, as_of)


def year_baseline(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per user, the sum of active accounts' first snapshots in the baseline year."""
    users, accounts, balances = _tables(spark, location, "users", "accounts", "balance_history")
    return ops.year_baseline(users, accounts, balances, as_of)


def active_balances(spark: SparkSession, location: str) -> DataFrame:
    """Snapshots of accounts that are active now, labelled with owner and account name."""
    accounts, balances = _tables(spark, location, "accounts", "balance_history")
    return ops.active_balances(balances, accounts)


def recent_balances(spark: SparkSession, location: str, since=RECENT_SINCE, k: int = RECENT_K) -> DataFrame:
    """The newest ``k`` snapshots per account since ``since``, ranked from 1."""
    (balances,) = _tables(spark, location, "balance_history")
    return ops.recent_balances(balances, since, k)


def equity_metrics(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per user, maximum drawdown and annualised return of daily equity from account closes."""
    users, accounts, balances = _tables(spark, location, "users", "accounts", "balance_history")
    return metrics.equity_metrics(users, accounts, balances, as_of)


def user_period_returns(
    spark: SparkSession, location: str, as_of=REPORT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Flagship report: every user's total balance and day, month and year returns.

    The anchors are computed once over all users before any tenant filter.  The result
    is also published as JSON files under ``out_dir`` (a fresh folder under the session's
    checkpoint folder by default) and returned as a DataFrame read back from them.
    """
    users, accounts, balances = _tables(spark, location, "users", "accounts", "balance_history")
    report = ops.period_returns(users, accounts, balances, as_of)
    target = out_dir or os.path.join(work_dir(spark, "user_period_returns"), "report")
    return export_report(report, target)
