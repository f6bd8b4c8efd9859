"""Daily equity of users from their accounts' closes, for any span of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.balances import active_accounts_of

EQUITY = "user_id bigint, day date, equity_usd decimal(25,2), change_usd decimal(26,2)"
OPENINGS = "account_id bigint, month date, opening_usd decimal(15,2)"


def daily_closes(balances: DataFrame) -> DataFrame:
    """``account_id, day, close_usd``: each account's last snapshot of each UTC day (ties: larger id)."""
    dated = balances.where(F.col("recorded_at").isNotNull())
    last = F.max(F.struct("recorded_at", "id", "total_balance_usd"))
    return dated.groupBy("account_id", F.to_date("recorded_at").alias("day")).agg(last.alias("last")).select(
        "account_id", "day", F.col("last.total_balance_usd").alias("close_usd")
    )


def user_equity(closes: DataFrame, openings: DataFrame, accounts: DataFrame, since: dt.date) -> DataFrame:
    """Each user's equity on every day from ``since`` on that one of their active accounts closed.

    ``closes`` holds the closes from ``since`` on and ``openings`` each account's latest close
    before it.  An account counts with its latest close; ``change_usd`` is the difference to the
    user's previous day, null on the first.  Closes become differences per account, whose running
    sum per user is the equity, so no account is repeated for the days on which it did not close.
    """
    before = F.date_sub(F.lit(since), 1)
    known = openings.select("account_id", before.alias("day"), F.col("opening_usd").alias("close_usd")).union(closes)
    owned = known.join(active_accounts_of(accounts).select("account_id", "user_id"), "account_id")
    previous = F.coalesce(F.lag("close_usd").over(Window.partitionBy("account_id", "user_id").orderBy("day")), F.lit(0))
    changes = owned.withColumn("change", F.col("close_usd") - previous).groupBy("user_id", "day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy("user_id").orderBy("day")
    equity = changes.select(
        "user_id", "day", F.sum("change").over(days).cast("decimal(25,2)").alias("equity_usd"),
        F.when(F.lag("day").over(days).isNotNull(), F.col("change")).cast("decimal(26,2)").alias("change_usd"),
    )
    return equity.where(F.col("day") >= F.lit(since))


def month_openings(closes: DataFrame, openings: DataFrame, since: dt.date, newest: dt.date) -> DataFrame:
    """Each account's latest close before the start of every month after ``since``, the first of a month.

    The last month is the one after the day ``newest``, that of the latest close.  Other arguments are those of :func:`user_equity`.
    """
    month = F.trunc("day", "month").cast("date")
    last = closes.groupBy("account_id", month.alias("of")).agg(F.max_by("close_usd", "day").alias("opening_usd"))
    last = last.union(openings.select("account_id", F.add_months(F.lit(since), -1).alias("of"), "opening_usd"))
    following = F.lead("of").over(Window.partitionBy("account_id").orderBy("of"))
    spans = last.withColumn("until", F.coalesce(following, F.add_months(F.lit(newest.replace(day=1)), 1)))
    months = F.explode(F.sequence(F.add_months("of", 1), "until", F.expr("INTERVAL 1 MONTH")))
    return spans.select("account_id", months.alias("month"), "opening_usd").where(F.col("month") > F.lit(since)).select("account_id", "month", "opening_usd")
