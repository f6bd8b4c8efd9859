"""Trading alerts received by webhook, judged by how the market moved after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.net import is_json_object
from ledgerlens.operators.exchange import json_string, time_bucket
from ledgerlens.sources.schemas import AMOUNT

HORIZON = "INTERVAL 24 HOURS"
AGE_SLOTS = 2


def trading_alerts(logs: DataFrame) -> DataFrame:
    """Log rows with a time whose body is one JSON object with a string ``ticker`` and the action 'buy' or 'sell'."""
    body = F.try_parse_json("request_body")
    found = logs.where(F.col("created_at").isNotNull() & is_json_object(F.col("request_body"))).select(
        "id", "webhook_source", json_string(body, "$.ticker").alias("ticker"), json_string(body, "$.action").alias("action"), "created_at"
    )
    return found.where(F.col("ticker").isNotNull() & F.col("action").isin("buy", "sell"))


def ticks_by_slot(ticks: DataFrame, width_seconds: int, max_age_seconds: int) -> DataFrame:
    """Ticks as (symbol, slot, tick) in slots of time; a slot's last tick also stands in the later slots where it may still count."""
    tick = F.struct(F.col("fetched_at").alias("at"), "id", "price").alias("tick")
    own = ticks.select("symbol", time_bucket(F.col("fetched_at"), width_seconds).alias("slot"), tick)
    later = F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + -(-max_age_seconds // width_seconds)))
    return own.unionByName(own.groupBy("symbol", "slot").agg(F.max("tick").alias("tick")).select("symbol", later.alias("slot"), "tick"))


def with_price_at(rows: DataFrame, symbol: str, at: Column, ticks: DataFrame, name: str, max_age_seconds: int, slots: int = AGE_SLOTS) -> DataFrame:
    """``rows`` with the price of their ``symbol`` column at the time ``at`` as column ``name``.

    That is the latest tick of any host within ``max_age_seconds`` up to the time, both ends
    included (ties: larger id), or null.  Rows and ticks meet by symbol and slot of time, of which
    ``slots`` make up the age, so that a busy symbol is shared out and a tick is shuffled about once.
    """
    width = max(1, max_age_seconds // slots)
    asked = rows.select(F.struct("*").alias("row"), F.col(symbol).alias("symbol"), at.alias("at")).withColumn("slot", time_bucket(F.col("at"), width))
    known = ticks_by_slot(ticks, width, max_age_seconds).withColumn("at", F.col("tick.at"))
    order = Window.partitionBy("symbol", "slot").orderBy("at", F.col("row").isNotNull(), "tick.id")
    last = F.last("tick", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = asked.unionByName(known, allowMissingColumns=True).withColumn("tick", last).where(F.col("row").isNotNull())
    fresh = F.col("tick.at") >= F.col("at") - F.make_dt_interval(secs=F.lit(max_age_seconds))
    return matched.select("row.*", F.when(fresh, F.col("tick.price")).cast(AMOUNT).alias(name))


def score_alerts(logs: DataFrame, ticks: DataFrame, max_age_seconds: int) -> DataFrame:
    """Every alert with the market's price at its time and a day later, and the return of following it.

    The return of a sale is that of the price falling; it is null without both prices.
    """
    alerts = with_price_at(trading_alerts(logs), "ticker", F.col("created_at"), ticks, "entry_price", max_age_seconds)
    alerts = with_price_at(alerts, "ticker", F.col("created_at") + F.expr(HORIZON), ticks, "exit_price", max_age_seconds)
    growth = F.when(F.col("entry_price") != 0, 100 * (F.col("exit_price").cast("double") / F.col("entry_price").cast("double") - 1))
    return alerts.withColumn("return_percent", F.when(F.col("action") == "sell", -growth).otherwise(growth))
