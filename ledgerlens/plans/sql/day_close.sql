-- Last snapshot of each active account on the anchor day at 2025-03-15 12:00:00 UTC.
WITH visible AS (
    SELECT *, CAST(timezone('UTC', recorded_at) AS DATE) AS d
    FROM balance_history
    WHERE recorded_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00'
),
anchors AS (
    SELECT
        (SELECT max(d) FROM visible WHERE d < DATE '2025-03-15') AS day_anchor,
        CASE WHEN (SELECT min(d) FROM visible) < DATE '2025-03-01' THEN DATE '2025-02-01' ELSE DATE '2025-03-01' END AS month_anchor,
        COALESCE((SELECT CAST(date_trunc('year', max(d)) AS DATE) FROM visible WHERE d < DATE '2025-01-01'), DATE '2025-01-01') AS year_anchor
)
SELECT p.account_id, a.name AS account_name, a.user_id, p.total_balance_usd, p.recorded_at
FROM (
    SELECT v.*, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at DESC, id DESC) AS rn
    FROM visible v, anchors x WHERE v.d = x.day_anchor
) p JOIN accounts a ON a.id = p.account_id AND a.is_active
WHERE p.rn = 1
ORDER BY a.user_id, a.name
