WITH d AS (SELECT DISTINCT line FROM motel_lines),
p AS (
  SELECT line, string_split(line, ',') AS f FROM d
)
SELECT f[1] AS motel_id, f[2] AS motel_name, f[3] AS country, f[4] AS url,
  CASE WHEN len(f) >= 5 THEN array_to_string(f[5:], ',') END AS comment
FROM p
