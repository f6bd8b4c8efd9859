-- Snapshots of accounts active now, labelled with owner and account name.
SELECT b.id, b.account_id, a.user_id, a.name AS account_name, b.total_balance_usd, b.recorded_at
FROM balance_history b JOIN accounts a ON a.id = b.account_id AND a.is_active
