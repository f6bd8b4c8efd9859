-- Kept and removed rows per table after deleting the batch's users with their accounts,
-- bots and balance history.
WITH doomed AS (SELECT DISTINCT user_id FROM user_changes WHERE op = 'delete'),
gone_accounts AS (SELECT id FROM accounts WHERE user_id IN (SELECT user_id FROM doomed))
SELECT 'users' AS table_name, CAST(count(*) FILTER (WHERE id NOT IN (SELECT user_id FROM doomed)) AS BIGINT) AS kept,
    CAST(count(*) FILTER (WHERE id IN (SELECT user_id FROM doomed)) AS BIGINT) AS removed FROM users
UNION ALL SELECT 'accounts', CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM doomed)) AS BIGINT),
    CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM doomed)) AS BIGINT) FROM accounts
UNION ALL SELECT 'bots', CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM doomed)) AS BIGINT),
    CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM doomed)) AS BIGINT) FROM bots
UNION ALL SELECT 'balance_history', CAST(count(*) FILTER (WHERE account_id NOT IN (SELECT id FROM gone_accounts)) AS BIGINT),
    CAST(count(*) FILTER (WHERE account_id IN (SELECT id FROM gone_accounts)) AS BIGINT) FROM balance_history
