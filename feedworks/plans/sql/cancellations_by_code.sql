SELECT carrier, cancellation_code, count(*) AS n FROM flights WHERE cancelled = 1 GROUP BY 1, 2
