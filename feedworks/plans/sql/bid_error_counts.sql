WITH f AS (SELECT string_split(line, ',') AS f FROM bid_lines)
SELECT f[2] AS bid_date, f[3] AS error, count(*) AS n
FROM f WHERE coalesce(starts_with(f[3], 'ERROR_'), false)
GROUP BY 1, 2
