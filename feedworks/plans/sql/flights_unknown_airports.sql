WITH ends AS (SELECT origin AS code, 'origin' AS role FROM flights UNION ALL SELECT dest, 'dest' FROM flights)
SELECT code, role, count(*) AS n FROM ends
WHERE code NOT IN (SELECT iata FROM airports)
GROUP BY 1, 2
