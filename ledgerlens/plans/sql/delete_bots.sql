-- Bots left after the batch's deletions (matched by id and owner).
SELECT id, user_id, name, strategy, status, win_rate, profit_factor, trades, initial_holding, holding, account_id, created_at, updated_at FROM bots b
WHERE NOT EXISTS (SELECT 1 FROM bot_changes c WHERE c.op = 'delete' AND c.bot_id = b.id AND c.user_id = b.user_id)
