-- Longest unbroken runs of failed margin polls per account.
WITH polls AS (
    SELECT DISTINCT id, account_id, fetched_at, http_status, coalesce(http_status <> 200, true) AS failed
    FROM api_responses WHERE endpoint = 'margin' AND account_id IS NOT NULL
),
marked AS (
    SELECT *, lead(fetched_at) OVER w AS next_at,
        row_number() OVER w - row_number() OVER (PARTITION BY account_id, failed ORDER BY fetched_at, id) AS run
    FROM polls WINDOW w AS (PARTITION BY account_id ORDER BY fetched_at, id)
)
SELECT first(id ORDER BY fetched_at, id) AS first_id, account_id, min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at,
    last(next_at ORDER BY fetched_at, id) AS recovered_at, count(*) AS failures,
    last(CASE WHEN http_status IS NULL THEN 'transport_error' WHEN http_status = 401 THEN 'unauthorized' WHEN http_status = 403 THEN 'forbidden'
              WHEN http_status = 429 THEN 'rate_limited' ELSE 'api_error' END ORDER BY fetched_at, id) AS last_outcome
FROM marked WHERE failed
GROUP BY account_id, run
