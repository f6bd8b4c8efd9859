-- Accounts after the batch's replacements (matched by id and owner) at 2025-03-31 23:59:59 UTC.
WITH latest AS (
    SELECT * FROM (SELECT *, max(seq) OVER (PARTITION BY account_id, user_id) AS last FROM account_changes WHERE op = 'replace') WHERE seq = last
),
valid AS (
    SELECT l.* FROM latest l
    WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.id = l.account_id AND a.user_id = l.user_id)
      AND l.name IS NOT NULL AND l.api_key IS NOT NULL AND l.api_secret IS NOT NULL
      AND length(l.name) <= 255 AND length(l.api_key) <= 255 AND length(l.api_secret) <= 255 AND coalesce(length(l.base_url), 0) <= 255
      AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = l.user_id AND a.name = l.name AND a.id <> l.account_id)
),
applied AS (SELECT * FROM (SELECT *, min(seq) OVER (PARTITION BY user_id, name) AS first FROM valid) WHERE seq = first)
SELECT a.id, a.user_id,
    CASE WHEN c.seq IS NULL THEN a.name ELSE c.name END AS name,
    CASE WHEN c.seq IS NULL THEN a.api_key ELSE c.api_key END AS api_key,
    CASE WHEN c.seq IS NULL THEN a.api_secret ELSE c.api_secret END AS api_secret,
    CASE WHEN c.seq IS NULL THEN a.base_url ELSE c.base_url END AS base_url,
    a.margin_enabled, a.is_active, a.created_at,
    CASE WHEN c.seq IS NULL THEN a.updated_at ELSE TIMESTAMPTZ '2025-03-31 23:59:59+00' END AS updated_at
FROM accounts a LEFT JOIN applied c ON c.account_id = a.id
