WITH s AS (SELECT * FROM flights WHERE month IN (6, 7, 8)),
codes AS (SELECT origin AS airport FROM s UNION SELECT dest FROM s),
dep AS (SELECT origin AS airport, count(flight_num) AS n FROM s GROUP BY origin),
arr AS (SELECT dest AS airport, count(flight_num) AS n FROM s GROUP BY dest)
SELECT c.airport, coalesce(dep.n, 0) AS departures, coalesce(arr.n, 0) AS arrivals,
       coalesce(dep.n, 0) + coalesce(arr.n, 0) AS total
FROM codes c LEFT JOIN dep ON c.airport = dep.airport LEFT JOIN arr ON c.airport = arr.airport
