-- Active accounts flagged with whether any bot links to them.
SELECT id, user_id, name, base_url, margin_enabled, is_active, created_at, updated_at,
    EXISTS (SELECT 1 FROM bots b WHERE b.account_id = a.id) AS account_active
FROM accounts a WHERE is_active
