SELECT CASE WHEN state_id IS NULL THEN 'null_state_id' ELSE 'too_long' END AS reason,
       state_id, date, tmin, tmax, snow, snwd, prcp
FROM weather
WHERE state_id IS NULL OR length(state_id) > 30 OR length(date) > 30 OR length(snow) > 30
