SELECT f.dest, a.city, count(*) AS n, avg(f.arr_delay) AS avg_delay
FROM flights f LEFT JOIN airports a ON f.dest = a.iata
WHERE f.arr_delay IS NOT NULL GROUP BY f.dest, a.city
