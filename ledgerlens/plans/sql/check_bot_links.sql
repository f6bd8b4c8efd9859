-- Verdict on the account link of every bot creation or update.
SELECT c.seq, c.bot_id, c.account_id,
    CASE WHEN c.account_id IS NULL THEN 'ok'
         WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = c.account_id AND a.is_active AND a.user_id = c.user_id) THEN 'not_found'
         WHEN EXISTS (SELECT 1 FROM bots b WHERE b.account_id = c.account_id AND b.id <> c.bot_id) THEN 'conflict'
         ELSE 'ok' END AS verdict
FROM bot_changes c WHERE c.op IN ('create', 'update')
