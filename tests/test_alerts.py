"""Alert scores against a plain search of all ticks."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.alerts import score_alerts, ticks_by_slot, with_price_at
from ledgerlens.sources import schemas
from ledgerlens.sources.tables import read_table


def test_ends_ties_and_bodies(spark):
    """Made-up alerts: the price an hour old counts, one microsecond more does not; the last of a repeated key counts."""
    noon = dt.datetime(2025, 1, 1, 12)
    ticks = spark.createDataFrame(
        [(1, "h", "X", 10.0, noon - dt.timedelta(hours=1)), (2, "h", "X", 30.0, noon + dt.timedelta(days=1)), (3, "g", "X", 20.0, noon + dt.timedelta(days=1))],
        "id long, base_url string, symbol string, price double, fetched_at timestamp").selectExpr("id", "base_url", "symbol", "cast(price AS decimal(18,8)) AS price", "fetched_at")
    bodies = ['{"ticker": "X", "action": "sell"}', '{"ticker": "Y", "action": "buy", "ticker": "X"}', '{"ticker": "X", "action": "BUY"}', '[]', '{"ticker": 5, "action": "buy"}', None]
    rows = [(i, body, noon) for i, body in enumerate(bodies)] + [(9, bodies[0], noon + dt.timedelta(microseconds=1)), (10, bodies[0], None)]
    logs = spark.createDataFrame([tuple({"id": i, "request_body": body, "created_at": at}.get(name) for name in schemas.WEBHOOK_LOGS.names) for i, body, at in rows], schemas.WEBHOOK_LOGS)
    found = {row["id"]: row["return_percent"] for row in score_alerts(logs, ticks, 3600).collect()}
    assert found == {0: pytest.approx(-100), 1: pytest.approx(100), 9: None}


@pytest.mark.parametrize("age", [1, 5, 60])
def test_prices_from_earlier_slots_and_repeated_rows(spark, age):
    """Made-up ticks and rows: every row, repeated ones and those without an id included, gets the latest price that is not too old."""
    random.seed(age)
    start = dt.datetime(2025, 1, 1)
    times = [start + dt.timedelta(seconds=random.randrange(600) / 2) for _ in range(160)]
    ticks = [(i, random.choice("XY"), i + 1, at) for i, at in enumerate(times[:80])]
    rows = [(random.choice((None, 1, 2)), random.choice("XYZ"), at) for at in times[80:]] * 2

    def price(symbol, at):
        fitting = [(t, i, p) for i, s, p, t in ticks if s == symbol and at - dt.timedelta(seconds=age) <= t <= at]
        return max(fitting)[2] if fitting else None

    known = spark.createDataFrame(ticks, "id long, symbol string, price int, fetched_at timestamp").withColumn("price", F.col("price").cast("decimal(18,8)"))
    found = with_price_at(spark.createDataFrame(rows, "id long, ticker string, at_ timestamp"), "ticker", F.col("at_"), known, "price", age)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(((*row, price(*row[1:])) for row in rows), key=repr)


def test_only_the_last_tick_of_a_slot_is_copied(spark):
    start = dt.datetime(2025, 1, 1)
    ticks = spark.range(900).select("id", F.lit("X").alias("symbol"), F.lit(1).cast("decimal(18,8)").alias("price"), (F.lit(start) + F.make_dt_interval(secs=F.col("id"))).alias("fetched_at"))
    assert ticks_by_slot(ticks, 1800, 3600).count() == 900 + 2
