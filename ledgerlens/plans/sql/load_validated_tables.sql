-- Row-rule report of users, accounts and bots: rows with any error or warning.
SELECT * FROM (
    SELECT 'users' AS table_name, CAST(id AS BIGINT) AS id, list_filter([CASE WHEN id IS NULL THEN 'null:id' END, CASE WHEN name IS NULL THEN 'null:name' END, CASE WHEN email IS NULL THEN 'null:email' END, CASE WHEN password_hash IS NULL THEN 'null:password_hash' END, CASE WHEN coalesce(length(name) > 255, false) THEN 'too_long:name' END, CASE WHEN coalesce(length(email) > 255, false) THEN 'too_long:email' END, CASE WHEN coalesce(length(password_hash) > 255, false) THEN 'too_long:password_hash' END, CASE WHEN coalesce(name = '', false) THEN 'empty:name' END, CASE WHEN coalesce(email = '', false) THEN 'empty:email' END], lambda x: x IS NOT NULL) AS reasons, list_filter([CASE WHEN coalesce(NOT regexp_full_match(email, '[^\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+@[^\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+\.[^\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+'), false) THEN 'email_shape' END], lambda x: x IS NOT NULL) AS warnings FROM users
    UNION ALL
    SELECT 'accounts' AS table_name, CAST(id AS BIGINT) AS id, list_filter([CASE WHEN id IS NULL THEN 'null:id' END, CASE WHEN user_id IS NULL THEN 'null:user_id' END, CASE WHEN name IS NULL THEN 'null:name' END, CASE WHEN api_key IS NULL THEN 'null:api_key' END, CASE WHEN api_secret IS NULL THEN 'null:api_secret' END, CASE WHEN coalesce(length(name) > 255, false) THEN 'too_long:name' END, CASE WHEN coalesce(length(api_key) > 255, false) THEN 'too_long:api_key' END, CASE WHEN coalesce(length(api_secret) > 255, false) THEN 'too_long:api_secret' END, CASE WHEN coalesce(length(base_url) > 255, false) THEN 'too_long:base_url' END], lambda x: x IS NOT NULL) AS reasons, list_filter([CASE WHEN coalesce(regexp_full_match(name, '[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*'), false) THEN 'empty:name' END, CASE WHEN coalesce(regexp_full_match(api_key, '[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*'), false) THEN 'empty:api_key' END, CASE WHEN coalesce(regexp_full_match(api_secret, '[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*'), false) THEN 'empty:api_secret' END], lambda x: x IS NOT NULL) AS warnings FROM accounts
    UNION ALL
    SELECT 'bots' AS table_name, CAST(id AS BIGINT) AS id, list_filter([CASE WHEN id IS NULL THEN 'null:id' END, CASE WHEN user_id IS NULL THEN 'null:user_id' END, CASE WHEN name IS NULL THEN 'null:name' END, CASE WHEN strategy IS NULL THEN 'null:strategy' END, CASE WHEN coalesce(length(name) > 255, false) THEN 'too_long:name' END, CASE WHEN coalesce(length(strategy) > 255, false) THEN 'too_long:strategy' END, CASE WHEN coalesce(length(status) > 255, false) THEN 'too_long:status' END, CASE WHEN coalesce(name = '', false) THEN 'empty:name' END, CASE WHEN coalesce(strategy = '', false) THEN 'empty:strategy' END, CASE WHEN coalesce(win_rate < 0 OR win_rate > 100, false) THEN 'check:win_rate' END, CASE WHEN coalesce(profit_factor < 0, false) THEN 'check:profit_factor' END, CASE WHEN coalesce(status NOT IN ('STOPPED', 'RUNNING', 'PAUSED', 'ERROR'), false) THEN 'check:status' END], lambda x: x IS NOT NULL) AS reasons, list_filter(CAST([] AS VARCHAR[]), lambda x: x IS NOT NULL) AS warnings FROM bots
) WHERE len(reasons) > 0 OR len(warnings) > 0
