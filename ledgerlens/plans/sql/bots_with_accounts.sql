-- Every bot with the name of its linked account (inactive accounts still match) or NULL.
SELECT b.id, b.user_id, b.name, b.strategy, b.status, b.win_rate, b.profit_factor, b.trades,
    b.initial_holding, b.holding, b.account_id, a.name AS account_name, b.created_at, b.updated_at
FROM bots b LEFT JOIN accounts a ON a.id = b.account_id
