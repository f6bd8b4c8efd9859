-- Global baseline periods at 2025-03-15 12:00:00 UTC over every dated snapshot up to then.
WITH dated AS (
    SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS d
    FROM balance_history
    WHERE recorded_at IS NOT NULL AND recorded_at <= TIMESTAMPTZ '2025-03-15 12:00:00+00'
)
SELECT
    (SELECT max(d) FROM dated WHERE d < DATE '2025-03-15') AS day_anchor,
    CASE WHEN (SELECT min(d) FROM dated) < DATE '2025-03-01' THEN DATE '2025-02-01' ELSE DATE '2025-03-01' END AS month_anchor,
    COALESCE((SELECT CAST(date_trunc('year', max(d)) AS DATE) FROM dated WHERE d < DATE '2025-01-01'), DATE '2025-01-01') AS year_anchor
