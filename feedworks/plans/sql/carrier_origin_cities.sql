SELECT f.carrier, CAST(len(list_distinct(list(a.city))) AS INTEGER) AS n_cities,
       list_sort(list_distinct(list(a.city))) AS cities
FROM flights f JOIN airports a ON f.origin = a.iata GROUP BY f.carrier
