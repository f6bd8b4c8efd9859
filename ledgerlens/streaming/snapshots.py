"""The balance recorder as a stream: captured margin replies become balance snapshots.

Each micro-batch of captured replies is handled by ``foreachBatch``:

1. its price ticks and margin replies are landed, partitioned by the hour they were fetched;
2. its margin replies are valued against every tick landed so far (reading only the
   hours the batch can need), together with earlier replies that a tick of this batch
   could price better (the backfill of late ticks);
3. accounts are re-read, so activations and deactivations apply from the next batch;
4. the earliest good reply per active account and minute is appended to the snapshot
   table (partitioned by ``recorded_date``) and the other replies to the rejects.

Replies that land late, even days after they were fetched, are valued when they land.
A minute that receives an earlier reply or a reply that receives a better price later gets
a second row; ``stored_snapshots`` keeps the earliest reply per account and minute at its
newest valuation, so the table reads the same as the batch result in any landing order.
Repeated deliveries change none of these picks.  Writes are idempotent per batch id, and the checkpoint resumes after the last
committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.exchange import BTC_PRICE_SYMBOL, margin_outcomes, price_ticks, time_bucket, value_outcomes
from ledgerlens.operators.snapshots import balance_snapshots
from ledgerlens.sources.schemas import AMOUNT, API_RESPONSES, MONEY
from ledgerlens.sources.tables import distinct_by_id
from ledgerlens.streaming.sinks import fetch_month, hours_near, read_batches, read_hours, write_batch, write_by_hour

TICK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("base_url", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("price", AMOUNT),
    T.StructField("fetched_at", T.TimestampType()),
])
OUTCOME_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("base_url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("assets", AMOUNT), T.StructField("liabilities", AMOUNT),
    T.StructField("reason", T.StringType()),
])
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("total_balance_usd", MONEY), T.StructField("recorded_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("reason", T.StringType()),
    T.StructField("fetched_month", T.DateType()), T.StructField("batch_id", T.LongType()),
])

BATCH_BYTES = 1 << 30  # of files; each micro-batch also has a fixed cost, which many small ones would add up


def replies_stream(spark: SparkSession, source: str, files_per_batch: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Captured replies in the folder ``source`` as a stream with the declared schema.

    Repeated deliveries are still in it; ``file_glob`` limits the source to matching file names.
    A micro-batch takes ``files_per_batch`` files, or else about ``BATCH_BYTES`` of them.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    return (
        spark.readStream.schema(API_RESPONSES)
        .options(**limit, **({"pathGlobFilter": file_glob} if file_glob else {}))
        .parquet(source)
    )


def land_ticks(batch: DataFrame, ticks_path: str, batch_id: int) -> DataFrame:
    """Append the batch's typed price ticks; return them, persisted so that each reply is parsed once."""
    ticks = price_ticks(batch).persist()
    write_by_hour(ticks, ticks_path, batch_id)
    return ticks


def snapshot_stream(
    spark: SparkSession,
    source: str,
    accounts: Callable[[], DataFrame],
    out_dir: str,
    checkpoint: str,
    max_age_seconds: int,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the recorder stream over the reply files in the folder ``source``.

    ``accounts`` returns the current accounts table and is called on every micro-batch.
    Snapshots go to ``<out_dir>/balance_history``, rejected replies to
    ``<out_dir>/rejects``; ticks and parsed margin replies are kept under ``<out_dir>``
    for valuation and backfill.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("ticks", "margins", "balance_history", "rejects")}

    def record(batch: DataFrame, batch_id: int) -> None:
        new_ticks = land_ticks(batch, paths["ticks"], batch_id)
        # parsed before repeated deliveries are dropped, so that no reply bodies are shuffled or kept
        margins = distinct_by_id(margin_outcomes(batch.where(F.col("endpoint") == "margin")))
        margins = margins.select(*OUTCOME_SCHEMA.names).persist()
        write_by_hour(margins, paths["margins"], batch_id)
        # earlier replies of the hosts and times that this batch's ticks can price
        first_ticks = new_ticks.where(F.col("symbol") == BTC_PRICE_SYMBOL).select(
            "base_url", F.col("fetched_at").alias("since"),
            F.explode(F.array(time_bucket(F.col("fetched_at"), max_age_seconds), time_bucket(F.col("fetched_at"), max_age_seconds) + 1)).alias("bucket"),
        ).groupBy("base_url", "bucket").agg(F.min("since").alias("since"))
        stored = read_hours(spark, paths["margins"], OUTCOME_SCHEMA, hours_near(new_ticks, after=max_age_seconds))
        retry = (
            stored.where(F.col("reason").isNull())
            .withColumn("bucket", time_bucket(F.col("fetched_at"), max_age_seconds))
            .join(first_ticks, ["base_url", "bucket"])
            .where(F.col("fetched_at") >= F.col("since"))
            .drop("bucket", "since")
        )
        todo = margins.unionByName(retry).dropDuplicates(["id"]).persist()
        ticks = read_hours(spark, paths["ticks"], TICK_SCHEMA, hours_near(todo, before=max_age_seconds))
        valued = value_outcomes(todo, ticks, max_age_seconds, prune_ticks=True).persist()
        snaps, rejects = balance_snapshots(valued, accounts())
        write_batch(snaps.withColumn("recorded_date", F.to_date("recorded_at")), paths["balance_history"], batch_id, "recorded_date")
        write_batch(rejects.withColumn("fetched_month", fetch_month("fetched_at")), paths["rejects"], batch_id, "fetched_month")
        for df in (valued, todo, margins, new_ticks):
            df.unpersist()

    writer = replies_stream(spark, source, files_per_batch, file_glob).writeStream.foreachBatch(record)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stored_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Recorded snapshots, one per account and minute: the earliest reply of the minute."""
    rows = read_batches(spark, os.path.join(out_dir, "balance_history"), SNAPSHOT_SCHEMA)
    return (
        rows.groupBy("account_id", F.date_trunc("minute", "recorded_at").alias("minute"))
        .agg(F.min(F.struct("recorded_at", "id", (-F.col("batch_id")).alias("newest"), "total_balance_usd")).alias("first"))
        .select(
            F.col("first.id").alias("id"),
            "account_id",
            F.col("first.total_balance_usd").alias("total_balance_usd"),
            F.col("first.recorded_at").alias("recorded_at"),
        )
    )


def stored_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Replies that were not recorded, with the reason from their latest attempt."""
    rows = read_batches(spark, os.path.join(out_dir, "rejects"), REJECT_SCHEMA)
    recorded = read_batches(spark, os.path.join(out_dir, "balance_history"), SNAPSHOT_SCHEMA).select("id")
    latest = rows.groupBy("id").agg(F.max(F.struct("batch_id", "account_id", "fetched_at", "reason")).alias("r"))
    return latest.join(recorded, "id", "left_anti").select(
        "id", F.col("r.account_id").alias("account_id"), F.col("r.fetched_at").alias("fetched_at"), F.col("r.reason").alias("reason")
    )
