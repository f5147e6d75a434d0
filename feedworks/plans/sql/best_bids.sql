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
dated AS (
  SELECT *, make_timestamp(yy, mm, dd, hh, 0, 0) AS hour
  FROM parts
  WHERE shaped AND hh BETWEEN 0 AND 23 AND mm BETWEEN 1 AND 12 AND yy BETWEEN 1 AND 9999
    AND dd >= 1 AND dd <= day(last_day(make_date(greatest(least(yy, 9999), 1), greatest(least(mm, 12), 1), 1)))
),
priced AS (
  SELECT *,
    CASE WHEN regexp_matches(us, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(us) AS DOUBLE) END AS us_p,
    CASE WHEN regexp_matches(mx, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(mx) AS DOUBLE) END AS mx_p,
    CASE WHEN regexp_matches(ca, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN CAST(trim(ca) AS DOUBLE) END AS ca_p
  FROM dated
),
eur AS (
  SELECT valid_from, max(rate) AS rate FROM exchange_rates
  WHERE upper(currency_code) = 'EUR' AND rate IS NOT NULL GROUP BY valid_from
),
rated AS (
  SELECT p.*, e.rate IS NOT NULL AS rate_found, coalesce(e.rate, 0.87) AS rate
  FROM priced p LEFT JOIN eur e ON p.bid_date = e.valid_from
),
conv AS (
  SELECT motel_id, bid_date AS raw_date, hour, rate_found, losa,
         CAST(round(CAST(CAST(price * rate AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) AS price
  FROM (
    SELECT *, 'US' AS losa, us_p AS price FROM rated
    UNION ALL SELECT *, 'MX', mx_p FROM rated
    UNION ALL SELECT *, 'CA', ca_p FROM rated
  ) WHERE price IS NOT NULL AND isfinite(price)
),
motels AS (
  SELECT DISTINCT string_split(line, ',')[1] AS motel_id, string_split(line, ',')[2] AS motel_name FROM motel_lines
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY motel_id, hour
      ORDER BY price DESC, CASE losa WHEN 'US' THEN 0 WHEN 'CA' THEN 1 ELSE 2 END) AS rn
  FROM conv
)
SELECT r.motel_id, m.motel_name, strftime(r.hour, '%Y-%m-%d %H:%M') AS bid_date, r.losa, r.price
FROM ranked r JOIN motels m ON r.motel_id = m.motel_id
WHERE r.rn = 1
