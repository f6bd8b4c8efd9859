-- Users after registering the batch's creations at 2025-03-31 23:59:59 UTC, walking the
-- valid changes one by one in seq order (emails and ids must stay unique).
WITH RECURSIVE valid AS (
    SELECT c.*, row_number() OVER (ORDER BY seq) AS k FROM user_changes c
    WHERE op = 'create'
      AND coalesce(name, '') <> '' AND coalesce(email, '') <> '' AND coalesce(password_hash, '') <> ''
      AND length(name) <= 255 AND length(email) <= 255
      AND user_id NOT IN (SELECT id FROM users)
      AND email NOT IN (SELECT email FROM users WHERE email IS NOT NULL)
),
walk(k, emails, ids, accepted) AS (
    SELECT 0, CAST([] AS VARCHAR[]), CAST([] AS BIGINT[]), CAST([] AS BIGINT[])
    UNION ALL
    SELECT v.k,
        CASE WHEN list_contains(w.emails, v.email) OR list_contains(w.ids, v.user_id) THEN w.emails ELSE list_append(w.emails, v.email) END,
        CASE WHEN list_contains(w.emails, v.email) OR list_contains(w.ids, v.user_id) THEN w.ids ELSE list_append(w.ids, v.user_id) END,
        CASE WHEN list_contains(w.emails, v.email) OR list_contains(w.ids, v.user_id) THEN w.accepted ELSE list_append(w.accepted, v.seq) END
    FROM walk w JOIN valid v ON v.k = w.k + 1
),
accepted AS (SELECT unnest(accepted) AS seq FROM (SELECT accepted FROM walk ORDER BY k DESC LIMIT 1))
SELECT id, name, email, password_hash, created_at, updated_at FROM users
UNION ALL
SELECT c.user_id, c.name, c.email, c.password_hash, TIMESTAMPTZ '2025-03-31 23:59:59+00', TIMESTAMPTZ '2025-03-31 23:59:59+00'
FROM user_changes c JOIN accepted a USING (seq)
