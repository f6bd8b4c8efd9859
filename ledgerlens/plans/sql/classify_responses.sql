-- Outcome label of every distinct captured reply.
SELECT DISTINCT id, endpoint, account_id, http_status,
    CASE WHEN http_status IS NULL THEN 'transport_error' WHEN http_status = 200 THEN 'ok'
         WHEN http_status = 401 THEN 'unauthorized' WHEN http_status = 403 THEN 'forbidden'
         WHEN http_status = 429 THEN 'rate_limited' ELSE 'api_error' END AS outcome,
    CASE WHEN http_status NOT IN (200, 401, 403, 429) THEN body END AS detail
FROM api_responses
