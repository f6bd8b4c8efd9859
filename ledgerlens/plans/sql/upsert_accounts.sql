-- Accounts after the batch's creations, applied as an upsert by owner and exact name at
-- 2025-03-31 23:59:59 UTC.
WITH valid AS (
    SELECT * FROM account_changes
    WHERE op = 'create' AND coalesce(name, '') <> '' AND coalesce(api_key, '') <> '' AND coalesce(api_secret, '') <> ''
      AND length(name) <= 255 AND length(api_key) <= 255 AND length(api_secret) <= 255 AND coalesce(length(base_url), 0) <= 255
),
firsts AS (SELECT * FROM (SELECT *, min(seq) OVER (PARTITION BY user_id, name) AS first FROM valid) WHERE seq = first),
matched AS (SELECT f.*, a.id AS match_id, a.is_active AS match_active FROM firsts f LEFT JOIN accounts a ON a.user_id = f.user_id AND a.name = f.name),
revive AS (SELECT * FROM matched WHERE match_id IS NOT NULL AND match_active = false),
fresh AS (SELECT * FROM matched WHERE match_id IS NULL AND account_id NOT IN (SELECT id FROM accounts)),
inserts AS (SELECT * FROM (SELECT *, min(seq) OVER (PARTITION BY account_id) AS first_id FROM fresh) WHERE seq = first_id)
SELECT a.id, a.user_id, a.name,
    CASE WHEN r.seq IS NULL THEN a.api_key ELSE r.api_key END AS api_key,
    CASE WHEN r.seq IS NULL THEN a.api_secret ELSE r.api_secret END AS api_secret,
    CASE WHEN r.seq IS NULL THEN a.base_url ELSE r.base_url END AS base_url,
    a.margin_enabled,
    CASE WHEN r.seq IS NULL THEN a.is_active ELSE true END AS is_active,
    a.created_at,
    CASE WHEN r.seq IS NULL THEN a.updated_at ELSE TIMESTAMPTZ '2025-03-31 23:59:59+00' END AS updated_at
FROM accounts a LEFT JOIN revive r ON r.match_id = a.id
UNION ALL
SELECT account_id, user_id, name, api_key, api_secret, coalesce(base_url, 'https://api.exchange.example'), false, true,
    TIMESTAMPTZ '2025-03-31 23:59:59+00', TIMESTAMPTZ '2025-03-31 23:59:59+00'
FROM inserts
