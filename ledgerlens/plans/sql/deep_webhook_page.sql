-- Places 501 to 550 of the logs newest first.
SELECT id, webhook_source, event_type, method, url_path, response_status, ip_address, processing_time_ms, error_message, is_successful, created_at FROM webhook_logs
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 50 OFFSET 500
