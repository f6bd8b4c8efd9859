-- Per user: total bot P&L, running bots, total trades and win rate weighted by number of trades.
SELECT user_id,
    sum(coalesce(holding, 0) - coalesce(initial_holding, 0)) AS total_pnl,
    CAST(count(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS active_bots,
    CAST(sum(coalesce(trades, 0)) AS BIGINT) AS total_trades,
    CAST(sum(coalesce(win_rate, 0) * coalesce(trades, 0)) AS DOUBLE) / NULLIF(sum(coalesce(trades, 0)), 0) AS win_rate
FROM bots GROUP BY user_id
