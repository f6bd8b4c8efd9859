-- Accounts after the batch's renames and re-hosts of active accounts at 2025-03-31 23:59:59 UTC.
WITH latest AS (
    SELECT * FROM (SELECT *, max(seq) OVER (PARTITION BY account_id, user_id) AS last FROM account_changes WHERE op = 'patch') WHERE seq = last
),
matched AS (
    SELECT l.*, coalesce(NULLIF(l.name, ''), a.name) AS new_name
    FROM latest l JOIN accounts a ON a.id = l.account_id AND a.user_id = l.user_id AND a.is_active
    WHERE coalesce(length(l.name), 0) <= 255 AND coalesce(length(l.base_url), 0) <= 255
),
valid AS (
    SELECT m.* FROM matched m
    WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = m.user_id AND a.name = m.new_name AND a.id <> m.account_id)
),
applied AS (SELECT * FROM (SELECT *, min(seq) OVER (PARTITION BY user_id, new_name) AS first FROM valid) WHERE seq = first)
SELECT a.id, a.user_id,
    CASE WHEN c.seq IS NULL THEN a.name ELSE c.new_name END AS name,
    a.api_key, a.api_secret,
    CASE WHEN c.seq IS NULL THEN a.base_url ELSE coalesce(NULLIF(c.base_url, ''), a.base_url) END AS base_url,
    a.margin_enabled, a.is_active, a.created_at,
    CASE WHEN c.seq IS NULL THEN a.updated_at ELSE TIMESTAMPTZ '2025-03-31 23:59:59+00' END AS updated_at
FROM accounts a LEFT JOIN applied c ON c.account_id = a.id
