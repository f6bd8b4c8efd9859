-- Per user at 2025-03-15 12:00:00 UTC: max drawdown and annualized return (percent) of
-- daily equity, built by brute force over every calendar day of each user's span.
WITH closes AS (
    SELECT account_id, d, total_balance_usd AS close FROM (
        SELECT *, CAST(timezone('UTC', recorded_at) AS DATE) AS d,
            row_number() OVER (PARTITION BY account_id, CAST(timezone('UTC', recorded_at) AS DATE) ORDER BY recorded_at DESC, id DESC) AS rn
        FROM balance_history WHERE recorded_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00'
    ) WHERE rn = 1
),
owned AS (SELECT c.*, a.user_id FROM closes c JOIN accounts a ON a.id = c.account_id AND a.is_active),
span AS (SELECT user_id, min(d) AS first_day, max(d) AS last_day FROM owned GROUP BY user_id),
days AS (SELECT user_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
grid AS (SELECT d.user_id, d.day, x.account_id FROM days d JOIN (SELECT DISTINCT user_id, account_id FROM owned) x USING (user_id)),
equity AS (
    SELECT g.user_id, g.day, SUM(COALESCE(o.close, 0)) AS equity
    FROM grid g ASOF LEFT JOIN owned o ON g.account_id = o.account_id AND g.day >= o.d
    GROUP BY g.user_id, g.day
),
curve AS (
    SELECT *, max(equity) OVER (PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM equity
),
summary AS (
    SELECT user_id,
        max(CASE WHEN peak > 0 THEN 1 - CAST(equity AS DOUBLE) / CAST(peak AS DOUBLE) END) AS dd,
        arg_min(equity, day) AS first_eq, arg_max(equity, day) AS last_eq,
        datediff('day', min(day), max(day)) AS days
    FROM curve GROUP BY user_id
)
SELECT u.id AS user_id, 100 * s.dd AS max_drawdown,
    CASE WHEN s.first_eq > 0 AND s.days > 0
        THEN 100 * (CAST(s.last_eq AS DOUBLE) / CAST(s.first_eq AS DOUBLE) - 1) * 365 / s.days END AS annualized_roi
FROM users u LEFT JOIN summary s ON s.user_id = u.id
