"""Pages of the webhook log at any depth, read from the few days that hold them.

``counts`` is a small table beside the log: how many rows each day has per source and outcome.
It tells on which days a page lies, so the rows of newer days are neither read nor sorted.
"""

from __future__ import annotations

import os
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators.webhooks import webhook_page
from ledgerlens.plans.defaults import DEEP_WEBHOOK_PAGE
from ledgerlens.session import use_utc, work_dir
from ledgerlens.sources.history_table import HistoryTable, open_history

COUNTS = "day date, webhook_source string, is_successful boolean, rows bigint, since bigint"


def log_counts(spark: SparkSession, state_dir: str) -> HistoryTable:
    return HistoryTable(spark, os.path.join(state_dir, "log_counts"), StructType.fromDDL(COUNTS), "day", by_month=True)


def update_counts(logs: HistoryTable, counts: HistoryTable) -> None:
    """Count anew the days whose files or number of rows differ from those last counted."""
    stored = logs.files().groupBy("day").agg(F.sum("rows").alias("rows"), F.max("since").alias("since"))
    counted = counts.read().groupBy("day").agg(F.sum("rows").alias("rows"), F.max("since").alias("since"))
    changed = stored.exceptAll(counted).union(counted.exceptAll(stored)).select("day").distinct()
    days = [row["day"] for row in changed.collect()]
    if days:
        months = _any_of("day", [day and day.replace(day=1) for day in days])
        rows = logs.read(_any_of("day", days)).groupBy(F.to_date("created_at").alias("day"), "webhook_source", "is_successful").agg(F.count("*").alias("rows"))
        new = rows.join(F.broadcast(stored.select(F.col("day").alias("of"), "since")), F.col("day").eqNullSafe(F.col("of"))).drop("of")
        counts.replace(months, counts.read(months).where(~_any_of("day", days)).union(new))


def _any_of(column: str, values: list) -> Column:
    """Whether ``column`` is one of ``values``, where null equals null."""
    known = F.coalesce(F.col(column).isin([value for value in values if value is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in values else known


def page_at(logs: HistoryTable, counts: HistoryTable, limit: int, offset: int, where: Column | None = None) -> DataFrame:
    """``limit`` logs after the ``offset`` newest; ``where`` may test ``webhook_source`` and ``is_successful``.

    Logs without a time come first and ties go to the larger id, as on every page.
    """
    where = F.lit(True) if where is None else where
    days = counts.read().where(where).groupBy("day").agg(F.sum("rows").alias("rows")).orderBy(F.desc_nulls_first("day")).collect()
    ends = list(accumulate((row["rows"] for row in days), initial=0))
    held = [place for place in range(len(days)) if ends[place] < offset + limit and ends[place + 1] > offset]
    skipped = ends[held[0]] if held else offset
    return webhook_page(logs.read(_any_of("day", [days[place]["day"] for place in held])).where(where), limit, offset - skipped)


def deep_webhook_page(
    spark: SparkSession,
    location: str,
    limit: int = DEEP_WEBHOOK_PAGE["limit"],
    offset: int = DEEP_WEBHOOK_PAGE["offset"],
    source: str | None = None,
    failed: bool = False,
    history_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """One page far back in the webhook log, of all logs, those of one source, or the failed ones."""
    use_utc(spark)
    logs = open_history(spark, location, "webhook_logs", history_dir or work_dir(spark, "webhook-logs"))
    counts = log_counts(spark, state_dir or work_dir(spark, "log-counts"))
    update_counts(logs, counts)
    where = F.lit(True) if source is None else F.col("webhook_source") == F.lit(source)
    return page_at(logs, counts, limit, offset, where & ~F.col("is_successful") if failed else where)
