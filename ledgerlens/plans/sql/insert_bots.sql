-- Bots after the batch's creations at 2025-03-31 23:59:59 UTC, walking valid changes in seq
-- order so names per user, ids and account links stay unique.
WITH RECURSIVE valid AS (
    SELECT c.*, c.user_id || '/' || c.name AS name_key, row_number() OVER (ORDER BY c.seq) AS k
    FROM bot_changes c
    WHERE c.op = 'create' AND coalesce(c.name, '') <> '' AND coalesce(c.strategy, '') <> '' AND length(c.name) <= 255 AND length(c.strategy) <= 255
      AND c.bot_id NOT IN (SELECT id FROM bots)
      AND EXISTS (SELECT 1 FROM users u WHERE u.id = c.user_id)
      AND (c.account_id IS NULL OR (
          EXISTS (SELECT 1 FROM accounts a WHERE a.id = c.account_id AND a.is_active AND a.user_id = c.user_id)
          AND NOT EXISTS (SELECT 1 FROM bots b WHERE b.account_id = c.account_id AND b.id <> c.bot_id)))
      AND NOT EXISTS (SELECT 1 FROM bots b WHERE b.user_id = c.user_id AND b.name = c.name AND b.id <> c.bot_id)
),
walk(k, names, ids, accts, accepted) AS (
    SELECT 0, CAST([] AS VARCHAR[]), CAST([] AS BIGINT[]), CAST([] AS BIGINT[]), CAST([] AS BIGINT[])
    UNION ALL
    SELECT v.k,
        CASE WHEN list_contains(w.names, v.name_key) OR coalesce(list_contains(w.accts, v.account_id), false) OR list_contains(w.ids, v.bot_id) THEN w.names ELSE list_append(w.names, v.name_key) END,
        CASE WHEN list_contains(w.names, v.name_key) OR coalesce(list_contains(w.accts, v.account_id), false) OR list_contains(w.ids, v.bot_id) THEN w.ids ELSE list_append(w.ids, v.bot_id) END,
        CASE WHEN list_contains(w.names, v.name_key) OR coalesce(list_contains(w.accts, v.account_id), false) OR list_contains(w.ids, v.bot_id) OR v.account_id IS NULL THEN w.accts ELSE list_append(w.accts, v.account_id) END,
        CASE WHEN list_contains(w.names, v.name_key) OR coalesce(list_contains(w.accts, v.account_id), false) OR list_contains(w.ids, v.bot_id) THEN w.accepted ELSE list_append(w.accepted, v.seq) END
    FROM walk w JOIN valid v ON v.k = w.k + 1
),
accepted AS (SELECT unnest(accepted) AS seq FROM (SELECT accepted FROM walk ORDER BY k DESC LIMIT 1))
SELECT id, user_id, name, strategy, status, win_rate, profit_factor, trades, initial_holding, holding, account_id, created_at, updated_at FROM bots
UNION ALL
SELECT c.bot_id, c.user_id, c.name, c.strategy, 'STOPPED', CAST(0 AS DECIMAL(5,2)), CAST(0 AS DECIMAL(10,2)), 0,
    coalesce(c.initial_holding, CAST(0 AS DECIMAL(15,2))), CAST(0 AS DECIMAL(15,2)), c.account_id, TIMESTAMPTZ '2025-03-31 23:59:59+00', TIMESTAMPTZ '2025-03-31 23:59:59+00'
FROM bot_changes c JOIN accepted USING (seq)
