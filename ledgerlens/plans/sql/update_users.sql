-- Users after the batch's profile updates at 2025-03-31 23:59:59 UTC.
WITH latest AS (
    SELECT * FROM (SELECT *, max(seq) OVER (PARTITION BY user_id) AS last FROM user_changes WHERE op = 'update') WHERE seq = last
),
valid AS (
    SELECT l.* FROM latest l
    WHERE l.user_id IN (SELECT id FROM users)
      AND coalesce(l.name, '') <> '' AND coalesce(l.email, '') <> ''
      AND length(l.name) <= 255 AND length(l.email) <= 255
      AND NOT EXISTS (SELECT 1 FROM users u WHERE u.email = l.email AND u.id <> l.user_id)
),
applied AS (
    SELECT * FROM (SELECT *, min(seq) OVER (PARTITION BY email) AS first FROM valid) WHERE seq = first
)
SELECT u.id,
    CASE WHEN a.seq IS NULL THEN u.name ELSE a.name END AS name,
    CASE WHEN a.seq IS NULL THEN u.email ELSE a.email END AS email,
    CASE WHEN a.seq IS NULL OR coalesce(a.password_hash, '') = '' THEN u.password_hash ELSE a.password_hash END AS password_hash,
    u.created_at,
    CASE WHEN a.seq IS NULL THEN u.updated_at ELSE TIMESTAMPTZ '2025-03-31 23:59:59+00' END AS updated_at
FROM users u LEFT JOIN applied a ON a.user_id = u.id
