-- All user profiles without the password hash.
SELECT id, name, email, created_at, updated_at FROM users
