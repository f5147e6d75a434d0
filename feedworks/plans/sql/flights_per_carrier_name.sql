SELECT c.description, count(f.flight_num) AS n
FROM flights f JOIN carriers c ON f.carrier = c.code
GROUP BY c.description
