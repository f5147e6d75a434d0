SELECT city_id, count(*) AS n FROM impressions i
WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_id = i.city_id)
GROUP BY city_id
