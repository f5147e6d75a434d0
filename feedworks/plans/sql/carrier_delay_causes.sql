SELECT carrier, count(*) FILTER (WHERE arr_delay >= 15) AS delayed_flights,
  CAST(coalesce(sum(carrier_delay), 0) AS BIGINT) AS carrier_delay,
  CAST(coalesce(sum(weather_delay), 0) AS BIGINT) AS weather_delay,
  CAST(coalesce(sum(nas_delay), 0) AS BIGINT) AS nas_delay,
  CAST(coalesce(sum(security_delay), 0) AS BIGINT) AS security_delay,
  CAST(coalesce(sum(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_delay
FROM flights GROUP BY carrier
