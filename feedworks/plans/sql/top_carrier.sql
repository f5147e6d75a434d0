SELECT carrier, description FROM (
  SELECT f.carrier, c.description, count(f.flight_num) AS n
  FROM flights f JOIN carriers c ON f.carrier = c.code
  GROUP BY f.carrier, c.description
) ORDER BY n DESC, carrier LIMIT 1
