-- Per user at 2025-03-15 12:00:00 UTC: the latest margin reply of each active account,
-- valued as in value_accounts when possible, else 0.
WITH replies AS (SELECT DISTINCT * FROM api_responses),
visible AS (SELECT * FROM replies WHERE fetched_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00'),
ticks AS (
    SELECT base_url, fetched_at AS tick_at, max(id) AS price_id FROM (
        SELECT * FROM visible WHERE endpoint = 'price' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    ) WHERE json_type(body, '$.symbol') = 'VARCHAR' AND body ->> '$.symbol' = 'BTCUSDT'
      AND json_type(body, '$.price') = 'VARCHAR' AND TRY_CAST(NULLIF(body ->> '$.price', '') AS DECIMAL(18,8)) IS NOT NULL
    GROUP BY base_url, fetched_at
),
priced AS (SELECT t.*, TRY_CAST(r.body ->> '$.price' AS DECIMAL(19,8)) AS price FROM ticks t JOIN replies r ON r.id = t.price_id),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, id DESC) AS rn
        FROM visible WHERE endpoint = 'margin' AND account_id IS NOT NULL
    ) WHERE rn = 1
),
margins AS (
    SELECT account_id, base_url, fetched_at, http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good,
        CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(NULLIF(body ->> '$.totalAssetOfBtc', '') AS DECIMAL(19,8)) END AS assets,
        CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(NULLIF(body ->> '$.totalLiabilityOfBtc', '') AS DECIMAL(19,8)) END AS liabilities
    FROM latest
),
valued AS (
    SELECT m.account_id,
        CASE WHEN coalesce(m.good, false) AND m.assets IS NOT NULL AND m.liabilities IS NOT NULL
              AND p.tick_at >= m.fetched_at - INTERVAL 1 HOUR
             THEN CAST(round(m.assets * p.price - m.liabilities * p.price, 2) AS DECIMAL(15,2)) END AS value
    FROM margins m ASOF LEFT JOIN priced p ON m.base_url = p.base_url AND m.fetched_at >= p.tick_at
)
SELECT u.id AS user_id,
    CAST(COALESCE((SELECT sum(v.value) FROM valued v JOIN accounts a ON a.id = v.account_id AND a.is_active WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS total_balance_usd
FROM users u
