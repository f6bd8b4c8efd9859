-- Duplicate keys and orphaned references across the stored tables.
SELECT 'users' AS table_name, 'id' AS "column", 'duplicate' AS kind, CAST(id AS VARCHAR) AS value, count(*) AS rows FROM users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', 'email', 'duplicate', email, count(*) FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'accounts', 'id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM accounts GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'accounts', 'user_id,name', 'duplicate', user_id || ',' || name, count(*) FROM accounts WHERE user_id IS NOT NULL AND name IS NOT NULL GROUP BY user_id, name HAVING count(*) > 1
UNION ALL SELECT 'bots', 'id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM bots GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'bots', 'user_id,name', 'duplicate', user_id || ',' || name, count(*) FROM bots WHERE user_id IS NOT NULL AND name IS NOT NULL GROUP BY user_id, name HAVING count(*) > 1
UNION ALL SELECT 'bots', 'account_id', 'duplicate', CAST(account_id AS VARCHAR), count(*) FROM bots WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL SELECT 'balance_history', 'id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM balance_history GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'webhook_logs', 'id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM webhook_logs GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'positions', 'id', 'duplicate', CAST(id AS VARCHAR), count(*) FROM positions GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'accounts', 'user_id', 'orphan', CAST(user_id AS VARCHAR), count(*) FROM accounts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'bots', 'user_id', 'orphan', CAST(user_id AS VARCHAR), count(*) FROM bots WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'bots', 'account_id', 'orphan', CAST(account_id AS VARCHAR), count(*) FROM bots WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) GROUP BY account_id
UNION ALL SELECT 'balance_history', 'account_id', 'orphan', CAST(account_id AS VARCHAR), count(*) FROM balance_history WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) GROUP BY account_id
UNION ALL SELECT 'positions', 'bot_id', 'orphan', CAST(bot_id AS VARCHAR), count(*) FROM positions WHERE bot_id IS NOT NULL AND bot_id NOT IN (SELECT id FROM bots WHERE id IS NOT NULL) GROUP BY bot_id
