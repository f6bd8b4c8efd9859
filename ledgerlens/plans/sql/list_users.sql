-- All profiles with their 1-based place newest first (NULL time first, ties by id).
SELECT id, name, email, created_at, updated_at,
    CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS BIGINT) AS position
FROM users
