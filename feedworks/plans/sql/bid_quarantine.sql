WITH f AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM bid_lines),
good AS (
  SELECT file_name, line_no, f[1] AS motel_id, f[2] AS bid_date, f[6] AS us, f[7] AS mx, f[9] AS ca
  FROM f WHERE NOT coalesce(starts_with(f[3], 'ERROR_'), false)
),
parts AS (
  SELECT *, TRY_CAST(string_split(bid_date, '-')[1] AS INTEGER) AS hh,
         TRY_CAST(string_split(bid_date, '-')[2] AS INTEGER) AS dd,
         TRY_CAST(string_split(bid_date, '-')[3] AS INTEGER) AS mm,
         TRY_CAST(string_split(bid_date, '-')[4] AS INTEGER) AS yy,
         coalesce(regexp_matches(bid_date, '^[0-9]+-[0-9]+-[0-9]+-[0-9]+$'), false) AS shaped
  FROM good
),
checked AS (
  SELECT *, coalesce(shaped AND hh BETWEEN 0 AND 23 AND mm BETWEEN 1 AND 12 AND yy BETWEEN 1 AND 9999
    AND dd >= 1 AND dd <= day(last_day(make_date(greatest(least(yy, 9999), 1), greatest(least(mm, 12), 1), 1))), false) AS ok
  FROM parts
),
prices AS (
  SELECT file_name, line_no, motel_id, 'US' AS losa, us AS value FROM checked WHERE ok
  UNION ALL SELECT file_name, line_no, motel_id, 'MX', mx FROM checked WHERE ok
  UNION ALL SELECT file_name, line_no, motel_id, 'CA', ca FROM checked WHERE ok
)
SELECT file_name, line_no, motel_id, 'invalid_date' AS reason, CAST(NULL AS VARCHAR) AS losa, bid_date AS value
FROM checked WHERE NOT ok
UNION ALL
SELECT file_name, line_no, motel_id, 'invalid_price', losa, value FROM prices
WHERE regexp_matches(value, '\S')
  AND NOT (regexp_matches(value, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           AND coalesce(isfinite(TRY_CAST(trim(value) AS DOUBLE)), false))
