-- Decoded spot replies with their balances list.
WITH replies AS (SELECT DISTINCT * FROM api_responses),
objects AS (SELECT * FROM replies WHERE endpoint = 'spot' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
SELECT id, account_id, base_url, fetched_at,
    from_json(body -> '$.balances', '[{"asset":"VARCHAR","free":"VARCHAR","locked":"VARCHAR"}]') AS balances
FROM objects
