"""Exchange reply jobs: classification, decoding, holdings, valuation, live totals, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import exchange
from ledgerlens.plans.defaults import MAX_PRICE_AGE_SECONDS, REPORT_AS_OF
from ledgerlens.session import use_utc
from ledgerlens.sources.tables import distinct_by_id, read_table


def _read(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, location, name) for name in names]


def classify_responses(spark: SparkSession, location: str) -> DataFrame:
    """Every captured exchange reply labelled by outcome."""
    (responses,) = _read(spark, location, "api_responses")
    return exchange.classify_responses(responses)


def price_ticks(spark: SparkSession, location: str) -> DataFrame:
    """Typed price ticks decoded from good price replies."""
    (responses,) = _read(spark, location, "api_responses")
    return exchange.price_ticks(responses)


def spot_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Decoded spot-account replies with their nested balances."""
    (responses,) = _read(spark, location, "api_responses")
    return exchange.spot_accounts(responses)


def spot_holdings(spark: SparkSession, location: str) -> DataFrame:
    """Non-empty asset holdings of every decoded spot reply."""
    (responses,) = _read(spark, location, "api_responses")
    return exchange.spot_holdings(exchange.spot_accounts(responses))


def margin_holdings(spark: SparkSession, location: str) -> DataFrame:
    """Held or borrowed margin assets of every decoded margin reply."""
    (responses,) = _read(spark, location, "api_responses")
    return exchange.margin_holdings(exchange.margin_accounts(responses))


def value_accounts(spark: SparkSession, location: str, max_age_seconds: int = MAX_PRICE_AGE_SECONDS) -> DataFrame:
    """Every margin reply valued in USD, or the reason it cannot be."""
    (responses,) = _read(spark, location, "api_responses")
    # parse first, then drop repeated deliveries: the shuffle carries totals, not bodies
    outcomes = distinct_by_id(exchange.margin_outcomes(responses.where(F.col("endpoint") == "margin")))
    return exchange.value_outcomes(outcomes, exchange.price_ticks(responses, exchange.BTC_PRICE_SYMBOL), max_age_seconds)


def account_capabilities(spark: SparkSession, location: str, max_age_seconds: int = MAX_PRICE_AGE_SECONDS) -> DataFrame:
    """Each account's key judged from its latest spot and margin replies."""
    (responses,) = _read(spark, location, "api_responses")
    return exchange.account_capabilities(responses, max_age_seconds)


def live_total(spark: SparkSession, location: str, as_of=REPORT_AS_OF, max_age_seconds: int = MAX_PRICE_AGE_SECONDS) -> DataFrame:
    """Per user, the latest valuation of every active account at ``as_of``; failed polls add 0."""
    users, accounts, responses = _read(spark, location, "users", "accounts", "api_responses")
    outcomes = exchange.live_valuations(responses, max_age_seconds, as_of)
    return exchange.live_total(users, accounts, outcomes)


def mark_positions(spark: SparkSession, location: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Open positions marked to the latest price of their symbol at ``as_of``."""
    positions, bots, responses = _read(spark, location, "positions", "bots", "api_responses")
    return exchange.mark_positions(positions, bots, exchange.price_ticks(responses), as_of)
