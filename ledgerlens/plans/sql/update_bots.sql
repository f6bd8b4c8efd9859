-- Bots after the batch's updates at 2025-03-31 23:59:59 UTC (highest seq per bot), walking
-- valid changes in seq order so names per user and account links stay unique.
WITH RECURSIVE latest AS (
    SELECT * FROM (SELECT *, max(seq) OVER (PARTITION BY bot_id, user_id) AS last FROM bot_changes WHERE op = 'update') WHERE seq = last
),
valid AS (
    SELECT c.*, c.user_id || '/' || c.name AS name_key, row_number() OVER (ORDER BY c.seq) AS k
    FROM latest c
    WHERE EXISTS (SELECT 1 FROM bots b WHERE b.id = c.bot_id AND b.user_id = c.user_id)
      AND coalesce(c.name, '') <> '' AND coalesce(c.strategy, '') <> '' AND length(c.name) <= 255 AND length(c.strategy) <= 255 AND (c.account_id IS NULL OR (
          EXISTS (SELECT 1 FROM accounts a WHERE a.id = c.account_id AND a.is_active AND a.user_id = c.user_id)
          AND NOT EXISTS (SELECT 1 FROM bots b WHERE b.account_id = c.account_id AND b.id <> c.bot_id))) AND NOT EXISTS (SELECT 1 FROM bots b WHERE b.user_id = c.user_id AND b.name = c.name AND b.id <> c.bot_id)
),
walk(k, names, ids, accts, accepted) AS (
    SELECT 0, CAST([] AS VARCHAR[]), CAST([] AS BIGINT[]), CAST([] AS BIGINT[]), CAST([] AS BIGINT[])
    UNION ALL
    SELECT v.k,
        CASE WHEN list_contains(w.names, v.name_key) OR coalesce(list_contains(w.accts, v.account_id), false) THEN w.names ELSE list_append(w.names, v.name_key) END,
        CASE WHEN list_contains(w.names, v.name_key) OR coalesce(list_contains(w.accts, v.account_id), false) THEN w.ids ELSE list_append(w.ids, v.bot_id) END,
        CASE WHEN list_contains(w.names, v.name_key) OR coalesce(list_contains(w.accts, v.account_id), false) OR v.account_id IS NULL THEN w.accts ELSE list_append(w.accts, v.account_id) END,
        CASE WHEN list_contains(w.names, v.name_key) OR coalesce(list_contains(w.accts, v.account_id), false) THEN w.accepted ELSE list_append(w.accepted, v.seq) END
    FROM walk w JOIN valid v ON v.k = w.k + 1
),
accepted AS (SELECT unnest(accepted) AS seq FROM (SELECT accepted FROM walk ORDER BY k DESC LIMIT 1)),
applied AS (SELECT c.* FROM latest c JOIN accepted USING (seq))
SELECT b.id, b.user_id,
    CASE WHEN a.seq IS NULL THEN b.name ELSE a.name END AS name,
    CASE WHEN a.seq IS NULL THEN b.strategy ELSE a.strategy END AS strategy,
    b.status, b.win_rate, b.profit_factor, b.trades,
    CASE WHEN a.seq IS NULL THEN b.initial_holding ELSE coalesce(a.initial_holding, CAST(0 AS DECIMAL(15,2))) END AS initial_holding,
    b.holding,
    CASE WHEN a.seq IS NULL THEN b.account_id ELSE a.account_id END AS account_id,
    b.created_at,
    CASE WHEN a.seq IS NULL THEN b.updated_at ELSE TIMESTAMPTZ '2025-03-31 23:59:59+00' END AS updated_at
FROM bots b LEFT JOIN applied a ON a.bot_id = b.id
