"""Balance snapshots from valued margin replies: at most one per account and minute.

The recorder values each active account from its margin reply and keeps the earliest good
reply of every minute.  ``balance_snapshots`` states that over any set of valuations, so
the batch job and the stream produce the same rows; the snapshot id is the reply id, which
is unique and the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.balances import active_accounts_of


def balance_snapshots(valuations: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valuations into snapshots and rejects.

    ``valuations`` has ``id, account_id, fetched_at, total_balance_usd, reason`` (see
    ``value_accounts``).  Snapshots are the earliest good valuation (ties by smaller id) per
    active account and UTC minute, as ``id, account_id, total_balance_usd, recorded_at``.
    Rejects carry ``id, account_id, fetched_at, reason``; a good reply of an account that
    is not active is rejected as 'inactive_account'.  Later good replies of an already
    recorded minute are neither.
    """
    active = active_accounts_of(accounts).select("account_id", F.lit(True).alias("active"))
    labelled = valuations.join(active, "account_id", "left")
    good = labelled.where(F.col("reason").isNull() & F.col("active").isNotNull())
    earliest = (
        good.groupBy("account_id", F.date_trunc("minute", "fetched_at").alias("minute"))
        .agg(F.min(F.struct("fetched_at", "id", "total_balance_usd")).alias("first"))
        .select(
            F.col("first.id").alias("id"),
            "account_id",
            F.col("first.total_balance_usd").alias("total_balance_usd"),
            F.col("first.fetched_at").alias("recorded_at"),
        )
    )
    rejects = labelled.where(F.col("reason").isNotNull() | F.col("active").isNull()).select(
        "id", "account_id", "fetched_at", F.coalesce("reason", F.lit("inactive_account")).alias("reason")
    )
    return earliest, rejects
