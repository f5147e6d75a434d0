WITH c AS (SELECT * FROM flights WHERE cancelled = 1),
counts AS (SELECT carrier, count(flight_num) AS n FROM c GROUP BY carrier HAVING count(flight_num) > 1),
cities AS (
  SELECT c.carrier, list_sort(list_distinct(list(a.city))) AS cities
  FROM c JOIN airports a ON c.origin = a.iata GROUP BY c.carrier
)
SELECT cities.carrier, counts.n, cities.cities
FROM counts LEFT JOIN cities ON counts.carrier = cities.carrier
