-- Bot report: link, status, counters and P&L per bot (NULL counters as 0, NULL status as '').
SELECT b.id AS bot_id, b.user_id, b.name, b.strategy, coalesce(b.status, '') AS status, b.account_id, a.name AS account_name,
    CAST(coalesce(b.holding, 0) - coalesce(b.initial_holding, 0) AS DECIMAL(16,2)) AS pnl,
    CAST(coalesce(b.win_rate, 0) AS DECIMAL(5,2)) AS win_rate,
    CAST(coalesce(b.profit_factor, 0) AS DECIMAL(10,2)) AS profit_factor,
    CAST(coalesce(b.trades, 0) AS INTEGER) AS trades
FROM bots b LEFT JOIN accounts a ON a.id = b.account_id
