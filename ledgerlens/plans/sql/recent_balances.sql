-- Newest 10 snapshots per account since 2025-03-01 00:00:00 UTC, ranked from 1.
SELECT id, account_id, total_balance_usd, recorded_at, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at DESC, id DESC) AS rank
    FROM balance_history
    WHERE recorded_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
)
WHERE rank <= 10
