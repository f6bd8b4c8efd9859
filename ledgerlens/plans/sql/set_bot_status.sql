-- Bots after the batch's status changes at 2025-03-31 23:59:59 UTC (highest seq per bot).
WITH latest AS (
    SELECT * FROM (SELECT *, max(seq) OVER (PARTITION BY bot_id, user_id) AS last FROM bot_changes WHERE op = 'status') WHERE seq = last
),
applied AS (
    SELECT l.* FROM latest l
    WHERE l.status IN ('STOPPED', 'RUNNING', 'PAUSED', 'ERROR')
      AND EXISTS (SELECT 1 FROM bots b WHERE b.id = l.bot_id AND b.user_id = l.user_id)
)
SELECT b.id, b.user_id, b.name, b.strategy,
    CASE WHEN a.seq IS NULL THEN b.status ELSE a.status END AS status,
    b.win_rate, b.profit_factor, b.trades, b.initial_holding, b.holding, b.account_id, b.created_at,
    CASE WHEN a.seq IS NULL THEN b.updated_at ELSE TIMESTAMPTZ '2025-03-31 23:59:59+00' END AS updated_at
FROM bots b LEFT JOIN applied a ON a.bot_id = b.id
