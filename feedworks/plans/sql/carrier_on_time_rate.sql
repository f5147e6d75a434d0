SELECT carrier, month, count(*) AS flights, count(*) FILTER (WHERE arr_delay < 15) AS on_time,
       count(*) FILTER (WHERE arr_delay < 15) / count(*) AS on_time_share
FROM flights WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL
GROUP BY carrier, month
