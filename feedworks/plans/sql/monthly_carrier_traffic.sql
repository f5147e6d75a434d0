SELECT carrier, month, count(*) AS n, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE diverted = 1) AS diverted
FROM flights GROUP BY 1, 2
