-- Kept and removed rows per table after dropping rows older than 2024-10-01 00:00:00 UTC.
SELECT 'balance_history' AS table_name,
    CAST(count(*) FILTER (WHERE recorded_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' OR recorded_at IS NULL) AS BIGINT) AS kept,
    CAST(count(*) FILTER (WHERE recorded_at < TIMESTAMPTZ '2024-10-01 00:00:00+00') AS BIGINT) AS removed
FROM balance_history
UNION ALL
SELECT 'webhook_logs',
    CAST(count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' OR created_at IS NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2024-10-01 00:00:00+00') AS BIGINT)
FROM webhook_logs
