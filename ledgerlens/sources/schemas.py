"""Declared schemas of the stored tables, the landed tables and the exchange payloads.

Stored tables: users, accounts, bots, balance_history, webhook_logs, positions.
Landed tables: api_responses (captured exchange replies) and webhook_requests
(captured inbound HTTP requests).  Change batches: user_changes, account_changes,
bot_changes.  Money is exact decimal and times are UTC timestamps.

Some columns declare a default.  A file from before such a column existed reads as if every row
held the default; a NULL that a file does hold stays NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
AMOUNT = T.DecimalType(18, 8)

DEFAULT_BASE_URL = "https://api.exchange.example"

EXISTS_DEFAULT = "EXISTS_DEFAULT"  # where Spark looks for the SQL literal that fills a column its file lacks


def _schema(*fields: tuple[str, T.DataType] | tuple[str, T.DataType, str]) -> T.StructType:
    """Nullable columns from (name, type) or (name, type, default as an SQL literal)."""
    return T.StructType([T.StructField(name, dtype, True, {EXISTS_DEFAULT: default[0]} if default else None) for name, dtype, *default in fields])


USERS = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("password_hash", T.StringType(), "''"),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

ACCOUNTS = _schema(
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("name", T.StringType()),
    ("api_key", T.StringType()),
    ("api_secret", T.StringType()),
    ("base_url", T.StringType(), f"'{DEFAULT_BASE_URL}'"),
    ("margin_enabled", T.BooleanType(), "false"),
    ("is_active", T.BooleanType(), "true"),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

BOTS = _schema(
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("name", T.StringType()),
    ("strategy", T.StringType()),
    ("status", T.StringType(), "'STOPPED'"),
    ("win_rate", T.DecimalType(5, 2), "0.0"),
    ("profit_factor", T.DecimalType(10, 2), "0.0"),
    ("trades", T.IntegerType(), "0"),
    ("initial_holding", MONEY, "0.0"),
    ("holding", MONEY, "0.0"),
    ("account_id", T.LongType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
)

BALANCE_HISTORY = _schema(
    ("id", T.LongType()),
    ("account_id", T.LongType()),
    ("total_balance_usd", MONEY, "0.0"),
    ("recorded_at", T.TimestampType()),
)

WEBHOOK_LOGS = _schema(
    ("id", T.LongType()),
    ("webhook_source", T.StringType()),
    ("event_type", T.StringType()),
    ("method", T.StringType(), "'POST'"),
    ("url_path", T.StringType()),
    ("headers", T.StringType()),
    ("query_params", T.StringType()),
    ("request_body", T.StringType()),
    ("response_status", T.IntegerType(), "200"),
    ("response_body", T.StringType()),
    ("ip_address", T.StringType()),
    ("user_agent", T.StringType()),
    ("processing_time_ms", T.IntegerType(), "0"),
    ("error_message", T.StringType()),
    ("is_successful", T.BooleanType(), "true"),
    ("created_at", T.TimestampType()),
)

POSITIONS = _schema(
    ("id", T.LongType()),
    ("bot_id", T.LongType()),
    ("symbol", T.StringType()),
    ("side", T.StringType()),
    ("quantity", AMOUNT),
    ("entry_price", AMOUNT),
    ("opened_at", T.TimestampType()),
)

API_RESPONSES = _schema(
    ("id", T.LongType()),
    ("endpoint", T.StringType()),
    ("account_id", T.LongType()),
    ("base_url", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
    ("landed_at", T.TimestampType()),
)

WEBHOOK_REQUESTS = _schema(
    ("id", T.LongType()),
    ("received_at", T.TimestampType()),
    ("webhook_source", T.StringType()),
    ("method", T.StringType()),
    ("url_path", T.StringType()),
    ("raw_query", T.StringType()),
    ("headers", T.StringType()),
    ("remote_addr", T.StringType()),
    ("content_length", T.LongType()),
    ("body", T.StringType()),
    ("processing_error", T.StringType()),
    ("landed_at", T.TimestampType()),
)

USER_CHANGES = _schema(
    ("seq", T.LongType()),
    ("op", T.StringType()),
    ("user_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("password_hash", T.StringType()),
    ("requested_at", T.TimestampType()),
)

ACCOUNT_CHANGES = _schema(
    ("seq", T.LongType()),
    ("op", T.StringType()),
    ("account_id", T.LongType()),
    ("user_id", T.LongType()),
    ("name", T.StringType()),
    ("api_key", T.StringType()),
    ("api_secret", T.StringType()),
    ("base_url", T.StringType()),
    ("requested_at", T.TimestampType()),
)

BOT_CHANGES = _schema(
    ("seq", T.LongType()),
    ("op", T.StringType()),
    ("bot_id", T.LongType()),
    ("user_id", T.LongType()),
    ("name", T.StringType()),
    ("strategy", T.StringType()),
    ("status", T.StringType()),
    ("initial_holding", MONEY),
    ("account_id", T.LongType()),
    ("requested_at", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "accounts": ACCOUNTS,
    "bots": BOTS,
    "balance_history": BALANCE_HISTORY,
    "webhook_logs": WEBHOOK_LOGS,
    "positions": POSITIONS,
    "api_responses": API_RESPONSES,
    "webhook_requests": WEBHOOK_REQUESTS,
    "user_changes": USER_CHANGES,
    "account_changes": ACCOUNT_CHANGES,
    "bot_changes": BOT_CHANGES,
}

# Exchange reply bodies, decoded with from_json.  Amounts arrive as numeric strings.
PRICE_BODY = _schema(("symbol", T.StringType()), ("price", T.StringType()))

SPOT_BALANCE = _schema(("asset", T.StringType()), ("free", T.StringType()), ("locked", T.StringType()))
SPOT_BODY = _schema(("balances", T.ArrayType(SPOT_BALANCE)))

MARGIN_ASSET = _schema(
    ("asset", T.StringType()),
    ("free", T.StringType()),
    ("locked", T.StringType()),
    ("borrowed", T.StringType()),
    ("interest", T.StringType()),
    ("netAsset", T.StringType()),
)
MARGIN_BODY = _schema(
    ("tradeEnabled", T.BooleanType()),
    ("transferEnabled", T.BooleanType()),
    ("borrowEnabled", T.BooleanType()),
    ("marginLevel", T.StringType()),
    ("totalAssetOfBtc", T.StringType()),
    ("totalLiabilityOfBtc", T.StringType()),
    ("totalNetAssetOfBtc", T.StringType()),
    ("userAssets", T.ArrayType(MARGIN_ASSET)),
)

# Header and query-parameter maps of a webhook log row.
MULTI_MAP = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
