-- day_baseline per user at 2025-03-15 12:00:00 UTC over active accounts.
WITH visible AS (
    SELECT *, CAST(timezone('UTC', recorded_at) AS DATE) AS d
    FROM balance_history
    WHERE recorded_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00' OR recorded_at IS NULL
),
anchors AS (
    SELECT
        (SELECT max(d) FROM visible WHERE d < DATE '2025-03-15') AS day_anchor,
        CASE WHEN (SELECT min(d) FROM visible) < DATE '2025-03-01' THEN DATE '2025-02-01' ELSE DATE '2025-03-01' END AS month_anchor,
        COALESCE((SELECT CAST(date_trunc('year', max(d)) AS DATE) FROM visible WHERE d < DATE '2025-01-01'), DATE '2025-01-01') AS year_anchor
),
latest AS (
    SELECT account_id, total_balance_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at DESC NULLS FIRST, id DESC) AS rn FROM visible
    ) WHERE rn = 1
),
day_close AS (
    SELECT account_id, total_balance_usd FROM (
        SELECT v.*, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at DESC, id DESC) AS rn
        FROM visible v, anchors a WHERE v.d = a.day_anchor
    ) WHERE rn = 1
),
month_open AS (
    SELECT account_id, total_balance_usd FROM (
        SELECT v.*, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at, id) AS rn
        FROM visible v, anchors a WHERE v.d >= a.month_anchor AND v.d < a.month_anchor + INTERVAL 1 MONTH
    ) WHERE rn = 1
),
year_open AS (
    SELECT account_id, total_balance_usd FROM (
        SELECT v.*, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at, id) AS rn
        FROM visible v, anchors a WHERE v.d >= a.year_anchor AND v.d < a.year_anchor + INTERVAL 1 YEAR
    ) WHERE rn = 1
),
active AS (SELECT id AS account_id, user_id FROM accounts WHERE is_active),
per_user AS (
    SELECT u.id AS user_id,
        CAST(COALESCE((SELECT sum(x.total_balance_usd) FROM latest x JOIN active a USING (account_id) WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS total,
        CAST(COALESCE((SELECT sum(x.total_balance_usd) FROM day_close x JOIN active a USING (account_id) WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS day_base,
        CAST(COALESCE((SELECT sum(x.total_balance_usd) FROM month_open x JOIN active a USING (account_id) WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS month_base,
        CAST(COALESCE((SELECT sum(x.total_balance_usd) FROM year_open x JOIN active a USING (account_id) WHERE a.user_id = u.id), 0) AS DECIMAL(25,2)) AS year_base
    FROM users u
)
SELECT user_id, day_base AS total_balance_usd FROM per_user
