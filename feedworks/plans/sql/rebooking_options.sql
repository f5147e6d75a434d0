WITH timed AS (
  SELECT DISTINCT * FROM flights
  WHERE month IS NOT NULL AND day_of_month IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60),
cancelled AS (SELECT *, row_number() OVER () AS id FROM timed WHERE cancelled = 1),
near AS (
  SELECT a.iata AS origin, b.iata AS other,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM airports a JOIN airports b ON a.iata <> b.iata),
options AS (
  SELECT c.id, f.crs_dep_time AS leaves, f.origin, f.carrier, coalesce(n.km, 0) AS km
  FROM cancelled c
  JOIN timed f ON f.cancelled = 0 AND f.year = c.year AND f.month = c.month AND f.day_of_month = c.day_of_month
    AND f.dest = c.dest
  LEFT JOIN near n ON n.origin = c.origin AND n.other = f.origin AND n.km <= 200
  WHERE (f.origin = c.origin AND f.crs_dep_time > c.crs_dep_time)
     OR (n.km IS NOT NULL AND f.crs_dep_time >= c.crs_dep_time + 300)),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS options,
         row_number() OVER (PARTITION BY id ORDER BY leaves, km, origin, carrier) AS place
  FROM options)
SELECT c.year, c.month, c.day_of_month, c.carrier, c.flight_num, c.origin, c.dest, c.crs_dep_time,
       coalesce(r.options, 0) AS options, r.leaves AS next_dep_time, r.origin AS next_origin, r.carrier AS next_carrier, r.km
FROM cancelled c LEFT JOIN ranked r ON r.id = c.id AND r.place = 1
