-- Held or borrowed margin assets of decoded margin replies, one row per list entry.
WITH replies AS (SELECT DISTINCT * FROM api_responses),
objects AS (SELECT * FROM replies WHERE endpoint = 'margin' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
entries AS (
    SELECT id, account_id, fetched_at,
        unnest(from_json(body -> '$.userAssets', '[{"asset":"VARCHAR","free":"VARCHAR","locked":"VARCHAR","borrowed":"VARCHAR","interest":"VARCHAR","netAsset":"VARCHAR"}]')) AS e,
        unnest(range(1, 1 + CAST(coalesce(json_array_length(body -> '$.userAssets'), 0) AS BIGINT))) AS position
    FROM objects
)
SELECT id, CAST(position AS INTEGER) AS position, account_id, fetched_at, e.asset AS asset,
    CASE WHEN e.free IS NULL OR e.free = '' THEN 0 ELSE TRY_CAST(e.free AS DECIMAL(18,8)) END AS free,
    CASE WHEN e.locked IS NULL OR e.locked = '' THEN 0 ELSE TRY_CAST(e.locked AS DECIMAL(18,8)) END AS locked,
    CASE WHEN e.borrowed IS NULL OR e.borrowed = '' THEN 0 ELSE TRY_CAST(e.borrowed AS DECIMAL(18,8)) END AS borrowed,
    CASE WHEN e.interest IS NULL OR e.interest = '' THEN 0 ELSE TRY_CAST(e.interest AS DECIMAL(18,8)) END AS interest,
    CASE WHEN e.netAsset IS NULL OR e.netAsset = '' THEN 0 ELSE TRY_CAST(e.netAsset AS DECIMAL(18,8)) END AS net_asset
FROM entries
WHERE coalesce(TRY_CAST(e.free AS DECIMAL(18,8)) > 0, false) OR coalesce(TRY_CAST(e.locked AS DECIMAL(18,8)) > 0, false)
   OR coalesce(TRY_CAST(e.borrowed AS DECIMAL(18,8)) > 0, false)
