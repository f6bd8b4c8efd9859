-- First 1000 logs between 2025-02-01 and 2025-02-02 00:00:00 UTC inclusive, newest first.
SELECT id, webhook_source, event_type, method, url_path, response_status, ip_address, processing_time_ms, error_message, is_successful, created_at FROM webhook_logs
WHERE created_at BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-02-02 00:00:00+00'
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 1000
