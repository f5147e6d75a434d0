SELECT count(f.flight_num) AS n
FROM flights f
JOIN airports o ON f.origin = o.iata
JOIN airports d ON f.dest = d.iata
WHERE f.month = 6 AND (o.city = 'New York' OR d.city = 'New York')
