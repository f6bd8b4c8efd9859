-- Live dashboard at 2025-03-15 12:00:00 UTC: each user's live total from the latest margin
-- reply of every active account, minus the stored day, month and year baselines.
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
),
stored AS (
    SELECT *, CAST(timezone('UTC', recorded_at) AS DATE) AS d
    FROM balance_history
    WHERE recorded_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00' OR recorded_at IS NULL
),
anchors AS (
    SELECT
        (SELECT max(d) FROM stored WHERE d < DATE '2025-03-15') AS day_anchor,
        CASE WHEN (SELECT min(d) FROM stored) < DATE '2025-03-01' THEN DATE '2025-02-01' ELSE DATE '2025-03-01' END AS month_anchor,
        COALESCE((SELECT CAST(date_trunc('year', max(d)) AS DATE) FROM stored WHERE d < DATE '2025-01-01'), DATE '2025-01-01') AS year_anchor
),
latest_snap AS (
    SELECT account_id, total_balance_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at DESC NULLS FIRST, id DESC) AS rn FROM stored
    ) WHERE rn = 1
),
day_close AS (
    SELECT account_id, total_balance_usd FROM (
        SELECT v.*, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at DESC, id DESC) AS rn
        FROM stored v, anchors a WHERE v.d = a.day_anchor
    ) WHERE rn = 1
),
month_open AS (
    SELECT account_id, total_balance_usd FROM (
        SELECT v.*, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at, id) AS rn
        FROM stored v, anchors a WHERE v.d >= a.month_anchor AND v.d < a.month_anchor + INTERVAL 1 MONTH
    ) WHERE rn = 1
),
year_open AS (
    SELECT account_id, total_balance_usd FROM (
        SELECT v.*, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at, id) AS rn
        FROM stored v, anchors a WHERE v.d >= a.year_anchor AND v.d < a.year_anchor + INTERVAL 1 YEAR
    ) WHERE rn = 1
),
active AS (SELECT id AS account_id, user_id FROM accounts WHERE is_active),
per_user AS (
    SELECT u.id AS user_id,
        CAST(COALESCE((SELECT sum(x.total_balance_usd) FROM latest_snap x JOIN active a USING (account_id) WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS total,
        CAST(COALESCE((SELECT sum(x.total_balance_usd) FROM day_close x JOIN active a USING (account_id) WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS day_base,
        CAST(COALESCE((SELECT sum(x.total_balance_usd) FROM month_open x JOIN active a USING (account_id) WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS month_base,
        CAST(COALESCE((SELECT sum(x.total_balance_usd) FROM year_open x JOIN active a USING (account_id) WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS year_base
    FROM users u
),
live AS (
    SELECT u.id AS user_id,
        CAST(COALESCE((SELECT sum(v.value) FROM valued v JOIN accounts a ON a.id = v.account_id AND a.is_active WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS total
    FROM users u
)
SELECT l.user_id, l.total AS total_balance_usd,
    CAST(l.total - p.day_base AS DECIMAL(26,2)) AS daily_return,
    CAST(l.total - p.month_base AS DECIMAL(26,2)) AS monthly_return,
    CAST(l.total - p.year_base AS DECIMAL(26,2)) AS yearly_return
FROM live l JOIN per_user p USING (user_id)
