"""Webhook log reports as jobs over the stored ``webhook_logs`` table at a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import alerts, exchange, webhooks
from ledgerlens.plans.defaults import (
    FAILED_WEBHOOK_PAGE,
    MAX_PRICE_AGE_SECONDS,
    WEBHOOK_PAGE,
    WEBHOOK_RANGE_PAGE,
    WEBHOOK_SOURCE_PAGE,
    WEBHOOK_STATS_SINCE,
)
from ledgerlens.session import use_utc
from ledgerlens.sources.tables import read_table


def _logs(spark: SparkSession, location: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, location, "webhook_logs")


def webhook_stats(spark: SparkSession, location: str, since=WEBHOOK_STATS_SINCE) -> DataFrame:
    """Per webhook source since ``since``: counts, mean processing time and last request, busiest first."""
    return webhooks.webhook_stats(_logs(spark, location), since)


def webhook_page(spark: SparkSession, location: str, limit: int = WEBHOOK_PAGE["limit"], offset: int = WEBHOOK_PAGE["offset"]) -> DataFrame:
    """One page of webhook logs, newest first."""
    return webhooks.webhook_page(_logs(spark, location), limit, offset)


def webhooks_by_source(
    spark: SparkSession,
    location: str,
    source: str = WEBHOOK_SOURCE_PAGE["source"],
    limit: int = WEBHOOK_SOURCE_PAGE["limit"],
    offset: int = WEBHOOK_SOURCE_PAGE["offset"],
) -> DataFrame:
    """One page of webhook logs from one source, newest first."""
    return webhooks.webhooks_by_source(_logs(spark, location), source, limit, offset)


def failed_webhooks(
    spark: SparkSession, location: str, limit: int = FAILED_WEBHOOK_PAGE["limit"], offset: int = FAILED_WEBHOOK_PAGE["offset"]
) -> DataFrame:
    """One page of failed webhook logs, newest first."""
    return webhooks.failed_webhooks(_logs(spark, location), limit, offset)


def webhooks_between(
    spark: SparkSession,
    location: str,
    start=WEBHOOK_RANGE_PAGE["start"],
    end=WEBHOOK_RANGE_PAGE["end"],
    limit: int = WEBHOOK_RANGE_PAGE["limit"],
    offset: int = WEBHOOK_RANGE_PAGE["offset"],
) -> DataFrame:
    """One page of webhook logs within a time range (both ends inclusive), newest first."""
    return webhooks.webhooks_between(_logs(spark, location), start, end, limit, offset)


def webhook_details(spark: SparkSession, location: str, keys: DataFrame) -> DataFrame:
    """Complete stored log rows for the ids in ``keys``."""
    return webhooks.webhook_details(_logs(spark, location), keys)


def score_alerts(spark: SparkSession, location: str, max_age_seconds: int = MAX_PRICE_AGE_SECONDS) -> DataFrame:
    """Every trading alert with the market's price then and a day later, and the return of following it."""
    ticks = exchange.price_ticks(read_table(spark, location, "api_responses"))
    return alerts.score_alerts(_logs(spark, location), ticks, max_age_seconds)
