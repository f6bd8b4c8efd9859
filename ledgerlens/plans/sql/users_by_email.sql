-- Users whose email exactly equals an email of the requested user changes.
SELECT id, name, email, created_at, updated_at FROM users
WHERE email IN (SELECT email FROM user_changes WHERE email IS NOT NULL)
