-- Newest snapshot per account at 2025-03-15 12:00:00 UTC; a NULL time counts as newest.
SELECT id, account_id, total_balance_usd, recorded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY recorded_at DESC NULLS FIRST, id DESC) AS rn
    FROM balance_history
    WHERE recorded_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00' OR recorded_at IS NULL
)
WHERE rn = 1
