-- Open positions marked to the latest tick of their symbol at 2025-03-15 12:00:00 UTC.
WITH replies AS (SELECT DISTINCT * FROM api_responses),
ticks AS (
    SELECT id, fetched_at, body ->> '$.symbol' AS symbol, TRY_CAST(NULLIF(body ->> '$.price', '') AS DECIMAL(18,8)) AS price
    FROM (SELECT * FROM replies WHERE endpoint = 'price' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
    WHERE json_type(body, '$.symbol') = 'VARCHAR' AND json_type(body, '$.price') = 'VARCHAR'
),
latest AS (
    SELECT symbol, arg_max(price, (fetched_at, id)) AS current_price, max(fetched_at) AS price_at
    FROM ticks WHERE price IS NOT NULL AND fetched_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00'
    GROUP BY symbol
)
SELECT p.id, p.bot_id, b.name AS bot_name, p.symbol, p.side, p.quantity, p.entry_price,
    l.current_price, l.price_at,
    CAST(floor((epoch_us(TIMESTAMPTZ '2025-03-15 12:00:00+00') - epoch_us(l.price_at)) / 1000000.0) AS BIGINT) AS age_seconds,
    CAST(CASE WHEN p.side = 'SHORT' THEN -1 ELSE 1 END * (CAST(l.current_price AS DECIMAL(38,16)) - p.entry_price) * p.quantity AS DECIMAL(38,16)) AS pnl
FROM positions p LEFT JOIN latest l ON l.symbol = p.symbol LEFT JOIN bots b ON b.id = p.bot_id
