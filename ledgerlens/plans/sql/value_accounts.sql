-- Every margin reply valued at the latest BTCUSDT tick of its host within one hour before
-- it (DuckDB ASOF JOIN), or the reason it cannot be valued.
WITH replies AS (SELECT DISTINCT * FROM api_responses),
ticks AS (
    SELECT base_url, fetched_at AS tick_at, max(id) AS price_id FROM (
        SELECT * FROM replies WHERE endpoint = 'price' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    ) WHERE json_type(body, '$.symbol') = 'VARCHAR' AND body ->> '$.symbol' = 'BTCUSDT'
      AND json_type(body, '$.price') = 'VARCHAR' AND TRY_CAST(NULLIF(body ->> '$.price', '') AS DECIMAL(18,8)) IS NOT NULL
    GROUP BY base_url, fetched_at
),
priced AS (
    SELECT t.*, TRY_CAST(r.body ->> '$.price' AS DECIMAL(19,8)) AS price
    FROM ticks t JOIN replies r ON r.id = t.price_id
),
margins AS (
    SELECT id, account_id, base_url, fetched_at, http_status,
        CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj,
        CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(NULLIF(body ->> '$.totalAssetOfBtc', '') AS DECIMAL(19,8)) END AS assets,
        CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN TRY_CAST(NULLIF(body ->> '$.totalLiabilityOfBtc', '') AS DECIMAL(19,8)) END AS liabilities
    FROM replies WHERE endpoint = 'margin'
),
reasoned AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status <> 200 THEN 'http_' || http_status
        WHEN NOT is_obj THEN 'bad_json' WHEN assets IS NULL OR liabilities IS NULL THEN 'bad_amount' END AS pre
    FROM margins
),
joined AS (
    SELECT m.*, p.price_id, p.tick_at, p.price
    FROM reasoned m ASOF LEFT JOIN priced p ON m.base_url = p.base_url AND m.fetched_at >= p.tick_at
),
final AS (
    SELECT *, COALESCE(pre, CASE WHEN tick_at IS NULL OR tick_at < fetched_at - INTERVAL 1 HOUR THEN 'no_price' END) AS reason
    FROM joined
)
SELECT id, account_id, base_url, fetched_at,
    CASE WHEN reason IS NULL THEN price_id END AS price_id,
    CASE WHEN reason IS NULL THEN CAST(round(assets * price - liabilities * price, 2) AS DECIMAL(15,2)) END AS total_balance_usd,
    reason
FROM final
