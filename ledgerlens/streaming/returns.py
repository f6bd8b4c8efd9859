"""The live dashboard as a stream: each user's live total and period returns, kept fresh.

Two streaming queries share the captured replies:

* the tick query lands typed price ticks (partitioned by the hour they were fetched);
* the state query keeps one state row per account, the latest margin reply (parsed to
  its totals, so the state stays small), with a stateful ``groupBy('account_id')`` in
  complete mode.  On every trigger (every 30 seconds as a service) it values those
  latest replies against the landed ticks, sums the active accounts per user and
  subtracts the day, month and year baselines.  Each account's baseline balances are read
  from the balance history once a day and stored.

Complete mode re-emits every account on each trigger, so the totals never depend on which
accounts changed, and a tick that lands late is picked up at the next refresh.  The
state lives in the checkpoint: a restart resumes with the same latest reply per account.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import as_utc, ts_lit
from ledgerlens.operators import balances
from ledgerlens.operators.exchange import live_total, margin_outcomes, value_outcomes
from ledgerlens.sources.sinks import write_table
from ledgerlens.streaming.sinks import hours_near, newest_batch, read_hours, write_batch
from ledgerlens.streaming.snapshots import TICK_SCHEMA, land_ticks, replies_stream

REFRESH = "30 seconds"

RESULT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("total_balance_usd", T.DecimalType(25, 2)),
    T.StructField("daily_return", T.DecimalType(26, 2)),
    T.StructField("monthly_return", T.DecimalType(26, 2)),
    T.StructField("yearly_return", T.DecimalType(26, 2)),
    T.StructField("batch_id", T.LongType()),
])


def tick_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger: dict | None = None, file_glob: str | None = None
) -> StreamingQuery:
    """Land typed price ticks from the reply stream under ``<out_dir>/ticks``."""
    ticks_path = os.path.join(out_dir, "ticks")
    replies = replies_stream(spark, source, file_glob=file_glob).where(F.col("endpoint") == "price")
    writer = replies.writeStream.foreachBatch(lambda batch, batch_id: land_ticks(batch, ticks_path, batch_id).unpersist())
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": REFRESH})).start()


def returns_stream(
    spark: SparkSession,
    source: str,
    tables: Callable[[], dict[str, DataFrame]],
    out_dir: str,
    checkpoint: str,
    as_of: Any | Callable[[], Any],
    max_age_seconds: int,
    trigger: dict | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the state query; results go to ``<out_dir>/returns``, one version per refresh.

    ``tables`` returns the current ``users``, ``accounts`` and ``balance_history``.  With a
    fixed ``as_of``, replies fetched later are ignored.  A service passes a function that
    returns the current time instead; its baselines move on with the day.
    """
    ticks_path = os.path.join(out_dir, "ticks")
    result_path = os.path.join(out_dir, "returns")
    margins = replies_stream(spark, source, file_glob=file_glob).where((F.col("endpoint") == "margin") & F.col("account_id").isNotNull())
    if not callable(as_of):
        margins = margins.where(F.col("fetched_at") <= ts_lit(as_of))
    baselines: dict[dt.date, DataFrame] = {}

    def baseline_marks(history: DataFrame) -> DataFrame:
        now = as_utc(as_of() if callable(as_of) else as_of)
        if now.date() not in baselines:
            marks = balances.account_marks(history, balances.resolve_anchors(history, now), latest=False)
            baselines.clear()
            baselines[now.date()] = write_table(marks, os.path.join(out_dir, "baselines", f"{now.date()}-{uuid.uuid4().hex}"))
        return baselines[now.date()]

    latest = margin_outcomes(margins).groupBy("account_id").agg(
        F.max(F.struct("fetched_at", "id", "base_url", "assets", "liabilities", "reason")).alias("latest")
    )

    def refresh(state: DataFrame, batch_id: int) -> None:
        current = tables()
        outcomes = state.select("account_id", *[F.col(f"latest.{c}").alias(c) for c in ("id", "base_url", "fetched_at", "assets", "liabilities", "reason")])
        outcomes = outcomes.persist()
        # an account silent for a year adds its own hour, not the year since
        ticks = read_hours(spark, ticks_path, TICK_SCHEMA, hours_near(outcomes, before=max_age_seconds))
        valued = value_outcomes(outcomes, ticks, max_age_seconds, prune_ticks=True)
        live = live_total(current["users"], current["accounts"], valued)
        report = balances.returns_from_marks(current["users"], current["accounts"], baseline_marks(current["balance_history"]), live)
        write_batch(report, result_path, batch_id)
        outcomes.unpersist()

    writer = latest.writeStream.outputMode("complete").foreachBatch(refresh)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": REFRESH})).start()


def latest_returns(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recent refresh of the live returns."""
    return newest_batch(spark, os.path.join(out_dir, "returns"), RESULT_SCHEMA).drop("batch_id")
