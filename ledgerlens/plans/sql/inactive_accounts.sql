-- Soft-deleted accounts matching the owner and exact name of a requested account creation.
SELECT id, user_id, name, base_url, margin_enabled, is_active, created_at, updated_at FROM accounts a
WHERE a.is_active = false
  AND EXISTS (SELECT 1 FROM account_changes c WHERE c.op = 'create' AND c.user_id = a.user_id AND c.name = a.name)
