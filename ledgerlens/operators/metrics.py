"""Dashboard metrics: equity curve statistics per user and bot fleet figures.

Equity is built without materialising a row per account and calendar day.  Each
account's daily close becomes a change against its previous close; a user's equity on a
day is the running sum of those changes, which carries every account's last close
forward over gaps.  Days without any change repeat the previous equity and peak, so
they cannot move the drawdown and need no row.  Every window is keyed by account or user
and spans at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ts_lit
from ledgerlens.operators.balances import active_accounts_of


def daily_closes(balances: DataFrame, as_of) -> DataFrame:
    """Per account and UTC day, the last snapshot of the day (ties by larger id)."""
    ts = F.col("recorded_at")
    last = Window.partitionBy("account_id", "day").orderBy(ts.desc(), F.col("id").desc())
    return (
        balances.where(ts <= ts_lit(as_of))
        .withColumn("day", F.to_date(ts))
        .withColumn("__rank", F.row_number().over(last))
        .where(F.col("__rank") == 1)
        .select("account_id", "day", F.col("total_balance_usd").alias("close"))
    )


def equity_metrics(users: DataFrame, accounts: DataFrame, balances: DataFrame, as_of) -> DataFrame:
    """Per user, ``max_drawdown`` and ``annualized_roi`` in percent.

    Daily equity is the sum of the user's active accounts' latest closes on or before each
    day, from the user's first to last day with a close.  ``max_drawdown`` is the largest
    ``1 - equity / running peak`` over days with a positive peak.  ``annualized_roi`` is
    ``(last / first - 1) * 365 / days`` and is NULL unless ``first`` and ``days`` are
    positive.  Users without closes get NULLs.
    """
    closes = daily_closes(balances, as_of).join(active_accounts_of(accounts).select("account_id", "user_id"), "account_id")
    by_account = Window.partitionBy("account_id").orderBy("day")
    changes = closes.withColumn("change", F.col("close") - F.coalesce(F.lag("close").over(by_account), F.lit(0)))
    daily = changes.groupBy("user_id", "day").agg(F.sum("change").alias("change"))
    by_user = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = daily.withColumn("equity", F.sum("change").over(by_user)).withColumn(
        "peak", F.max("equity").over(by_user)
    )
    equity = F.col("equity").cast("double")
    peak = F.col("peak").cast("double")
    summary = curve.groupBy("user_id").agg(
        F.max(F.when(peak > 0, F.lit(1.0) - equity / peak)).alias("drawdown"),
        F.min(F.struct("day", "equity")).alias("first"),
        F.max(F.struct("day", "equity")).alias("last"),
    )
    days = F.datediff(F.col("last.day"), F.col("first.day"))
    first = F.col("first.equity").cast("double")
    last = F.col("last.equity").cast("double")
    roi = F.when((first > 0) & (days > 0), F.lit(100.0) * (last / first - F.lit(1.0)) * F.lit(365.0) / days)
    result = summary.select("user_id", (F.lit(100.0) * F.col("drawdown")).alias("max_drawdown"), roi.alias("annualized_roi"))
    return users.select(F.col("id").alias("user_id")).join(result, "user_id", "left")


def fleet_metrics(bots: DataFrame) -> DataFrame:
    """Per user: total bot P&L, running bots, total trades and win rate weighted by number of trades.

    P&L is ``holding - initial_holding`` with NULLs as 0.  The win rate is NULL when the
    user's bots report no trades.
    """
    pnl = F.coalesce("holding", F.lit(0)) - F.coalesce("initial_holding", F.lit(0))
    trades = F.coalesce("trades", F.lit(0))
    return bots.groupBy("user_id").agg(
        F.sum(pnl).alias("total_pnl"),
        F.count_if(F.col("status") == F.lit("RUNNING")).alias("active_bots"),
        F.sum(trades).cast("long").alias("total_trades"),
        F.try_divide(
            F.sum(F.coalesce("win_rate", F.lit(0)) * trades).cast("double"), F.sum(trades).cast("double")
        ).alias("win_rate"),
    )
