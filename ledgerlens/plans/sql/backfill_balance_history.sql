-- Snapshots from captured margin replies for account minutes that the history lacks; ids
-- continue after the largest stored one.
WITH recorded AS (
WITH replies AS (SELECT DISTINCT * FROM api_responses),
ticks AS (
    SELECT base_url, fetched_at AS tick_at, max(id) AS price_id FROM (
        SELECT * FROM replies WHERE endpoint = 'price' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    ) WHERE json_type(body, '$.symbol') = 'VARCHAR' AND body ->> '$.symbol' = 'BTCUSDT'
      AND json_type(body, '$.price') = 'VARCHAR' AND TRY_CAST(NULLIF(body ->> '$.price', '') AS DECIMAL(18,8)) IS NOT NULL
    GROUP BY base_url, fetched_at
),
priced AS (SELECT t.*, TRY_CAST(r.body ->> '$.price' AS DECIMAL(19,8)) AS price FROM ticks t JOIN replies r ON r.id = t.price_id),
margins AS (
    SELECT id, account_id, base_url, fetched_at,
        CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(NULLIF(body ->> '$.totalAssetOfBtc', '') AS DECIMAL(19,8)) END AS assets,
        CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(NULLIF(body ->> '$.totalLiabilityOfBtc', '') AS DECIMAL(19,8)) END AS liabilities
    FROM replies WHERE endpoint = 'margin' AND http_status = 200
),
valued AS (
    SELECT m.id, m.account_id, m.fetched_at,
        CAST(round(m.assets * p.price - m.liabilities * p.price, 2) AS DECIMAL(15,2)) AS value
    FROM margins m ASOF JOIN priced p ON m.base_url = p.base_url AND m.fetched_at >= p.tick_at
    WHERE m.assets IS NOT NULL AND m.liabilities IS NOT NULL AND p.tick_at >= m.fetched_at - INTERVAL 1 HOUR
      AND m.account_id IN (SELECT id FROM accounts WHERE is_active)
)
SELECT id, account_id, value AS total_balance_usd, fetched_at AS recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, date_trunc('minute', timezone('UTC', fetched_at)) ORDER BY fetched_at, id) AS rn
    FROM valued
) WHERE rn = 1
)
SELECT n.id + (SELECT coalesce(max(id), 0) FROM balance_history) AS id, n.account_id, n.total_balance_usd, n.recorded_at
FROM recorded n
WHERE NOT EXISTS (SELECT 1 FROM balance_history b WHERE b.account_id = n.account_id AND date_trunc('minute', b.recorded_at) = date_trunc('minute', n.recorded_at))
