WITH dep AS (SELECT origin AS airport, count(flight_num) AS n FROM flights WHERE month IN (6, 7, 8) GROUP BY origin),
arr AS (SELECT dest AS airport, count(flight_num) AS n FROM flights WHERE month IN (6, 7, 8) GROUP BY dest),
u AS (SELECT * FROM dep UNION SELECT * FROM arr)
SELECT airport, CAST(sum(n) AS BIGINT) AS n FROM u GROUP BY airport ORDER BY n DESC, airport LIMIT 5
