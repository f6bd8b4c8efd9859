-- Key checks per account from its latest spot and margin replies (margin valued as in
-- value_accounts with a one-hour price age).
WITH replies AS (SELECT DISTINCT * FROM api_responses),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id, endpoint ORDER BY fetched_at DESC, id DESC) AS rn
        FROM replies WHERE endpoint IN ('spot', 'margin') AND account_id IS NOT NULL
    ) WHERE rn = 1
),
ticks AS (
    SELECT base_url, fetched_at AS tick_at, max(id) AS price_id FROM (
        SELECT * FROM replies WHERE endpoint = 'price' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    ) WHERE json_type(body, '$.symbol') = 'VARCHAR' AND body ->> '$.symbol' = 'BTCUSDT'
      AND json_type(body, '$.price') = 'VARCHAR' AND TRY_CAST(NULLIF(body ->> '$.price', '') AS DECIMAL(18,8)) IS NOT NULL
    GROUP BY base_url, fetched_at
),
margins AS (
    SELECT account_id, base_url, fetched_at, http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good,
        CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(NULLIF(body ->> '$.totalAssetOfBtc', '') AS DECIMAL(19,8)) END AS assets,
        CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(NULLIF(body ->> '$.totalLiabilityOfBtc', '') AS DECIMAL(19,8)) END AS liabilities
    FROM latest WHERE endpoint = 'margin'
),
valued AS (
    SELECT m.account_id,
        coalesce(m.good, false) AND m.assets IS NOT NULL AND m.liabilities IS NOT NULL
            AND coalesce(t.tick_at >= m.fetched_at - INTERVAL 1 HOUR, false) AS ok
    FROM margins m ASOF LEFT JOIN ticks t ON m.base_url = t.base_url AND m.fetched_at >= t.tick_at
),
spot AS (SELECT account_id, http_status, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS ok FROM latest WHERE endpoint = 'spot')
SELECT a.account_id,
    coalesce(s.ok, false) AS is_valid,
    coalesce(s.ok, false) AS spot_enabled,
    coalesce(s.ok, false) AND coalesce(v.ok, false) AS margin_enabled,
    CASE WHEN s.account_id IS NULL THEN 'no spot reply'
         WHEN s.http_status IS NULL THEN 'spot request failed: no reply'
         WHEN s.http_status <> 200 THEN 'spot request failed: http ' || s.http_status
         WHEN NOT s.ok THEN 'spot reply is not a JSON object' END AS error_message
FROM (SELECT DISTINCT account_id FROM latest) a
LEFT JOIN spot s USING (account_id) LEFT JOIN valued v USING (account_id)
