-- One row per account and UTC date of the balance history.
SELECT account_id, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS recorded_date,
    first(total_balance_usd ORDER BY recorded_at, id) AS open_usd, last(total_balance_usd ORDER BY recorded_at, id) AS close_usd,
    min(total_balance_usd) AS low_usd, max(total_balance_usd) AS high_usd, count(*) AS snapshots, min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM balance_history WHERE recorded_at IS NOT NULL
GROUP BY 1, 2
