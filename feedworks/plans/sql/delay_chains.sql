WITH known AS (
  SELECT DISTINCT * FROM flights
  WHERE month IS NOT NULL AND day_of_month IS NOT NULL AND crs_dep_time IS NOT NULL AND arr_delay IS NOT NULL
    AND replace(tail_num, '0', '') <> ''),
steps AS (
  SELECT year, month, day_of_month, tail_num, crs_dep_time, count(*) FILTER (arr_delay >= 15) AS late,
         sum(arr_delay) FILTER (arr_delay >= 15) AS minutes, min(origin) FILTER (arr_delay >= 15) AS origin
  FROM known GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, day_of_month, tail_num ORDER BY crs_dep_time)
    - row_number() OVER (PARTITION BY year, month, day_of_month, tail_num, late > 0 ORDER BY crs_dep_time) AS run
  FROM steps)
SELECT year, month, day_of_month, tail_num, min(crs_dep_time) AS began, arg_min(origin, crs_dep_time) AS airport,
       sum(late)::BIGINT AS late_flights, sum(minutes)::BIGINT AS minutes
FROM numbered WHERE late > 0
GROUP BY year, month, day_of_month, tail_num, run
