-- Accounts after soft-deleting those matched by id and owner at 2025-03-31 23:59:59 UTC.
SELECT id, user_id, name, api_key, api_secret, base_url, margin_enabled,
    CASE WHEN hit THEN false ELSE is_active END AS is_active, created_at,
    CASE WHEN hit THEN TIMESTAMPTZ '2025-03-31 23:59:59+00' ELSE updated_at END AS updated_at
FROM (
    SELECT a.*, EXISTS (SELECT 1 FROM account_changes c WHERE c.op = 'deactivate' AND c.account_id = a.id AND c.user_id = a.user_id) AS hit
    FROM accounts a
)
