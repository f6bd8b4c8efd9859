-- Per source since 2025-01-01 00:00:00 UTC: counts, mean processing time, last request.
SELECT webhook_source,
    CAST(count(*) AS BIGINT) AS total_requests,
    CAST(count(*) FILTER (WHERE is_successful) AS BIGINT) AS successful_requests,
    CAST(count(*) FILTER (WHERE NOT is_successful) AS BIGINT) AS failed_requests,
    avg(processing_time_ms) AS avg_processing_time_ms,
    max(created_at) AS last_request_at
FROM webhook_logs
WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY webhook_source
