WITH f AS (SELECT string_split(line, ',') AS f FROM bid_lines),
good AS (SELECT f[1] AS motel_id, f[2] AS bid_date, f[6] AS us, f[7] AS mx, f[9] AS ca
         FROM f WHERE NOT coalesce(starts_with(f[3], 'ERROR_'), false))
SELECT motel_id, bid_date, 'US' AS losa, us AS price_text FROM good
UNION ALL SELECT motel_id, bid_date, 'MX', mx FROM good
UNION ALL SELECT motel_id, bid_date, 'CA', ca FROM good
