-- Typed ticks from price replies with status 200 and a JSON object body holding a string
-- symbol and a decimal price string.
WITH replies AS (SELECT DISTINCT * FROM api_responses),
objects AS (SELECT * FROM replies WHERE endpoint = 'price' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
typed AS (
    SELECT id, base_url, fetched_at,
        CASE WHEN json_type(body, '$.symbol') = 'VARCHAR' THEN body ->> '$.symbol' END AS symbol,
        CASE WHEN json_type(body, '$.price') = 'VARCHAR' THEN TRY_CAST(NULLIF(body ->> '$.price', '') AS DECIMAL(18,8)) END AS price
    FROM objects
)
SELECT id, base_url, symbol, price, fetched_at FROM typed WHERE symbol IS NOT NULL AND price IS NOT NULL
