SELECT state_id, substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month, count(*) AS days,
       min(tmin) AS min_tmin, max(tmax) AS max_tmax, CAST(coalesce(sum(prcp), 0) AS BIGINT) AS prcp,
       count(*) FILTER (WHERE tmin > tmax) AS inverted
FROM weather
WHERE state_id IS NOT NULL AND coalesce(regexp_matches(date, '^[0-9]{8}$'), false)
GROUP BY 1, 2
