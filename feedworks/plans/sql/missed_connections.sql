WITH timed AS (
  SELECT *, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS due
  FROM (SELECT DISTINCT * FROM flights)
  WHERE month IS NOT NULL AND day_of_month IS NOT NULL AND crs_arr_time >= crs_dep_time
    AND crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60
    AND crs_arr_time BETWEEN 0 AND 2359 AND crs_arr_time % 100 < 60)
SELECT a.dest AS airport, count(*) AS connections,
  count(*) FILTER (a.arr_delay IS NULL OR b.dep_delay IS NULL OR b.leaves - a.due - a.arr_delay + b.dep_delay < 30) AS missed
FROM timed a JOIN timed b
  ON a.carrier = b.carrier AND a.year = b.year AND a.month = b.month AND a.day_of_month = b.day_of_month
  AND a.dest = b.origin AND b.dest <> a.origin AND b.leaves - a.due BETWEEN 30 AND 120
GROUP BY a.dest
