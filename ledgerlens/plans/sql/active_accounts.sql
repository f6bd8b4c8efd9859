-- Active accounts without credentials.
SELECT id, user_id, name, base_url, margin_enabled, is_active, created_at, updated_at FROM accounts WHERE is_active
