SELECT origin, dest, count(*) AS n FROM flights GROUP BY 1, 2 ORDER BY n DESC, origin, dest LIMIT 10
