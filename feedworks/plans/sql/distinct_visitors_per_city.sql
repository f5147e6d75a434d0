SELECT c.city, count(DISTINCT i.visitor_id) AS visitors, count(*) AS impressions
FROM impressions i JOIN cities c ON i.city_id = c.city_id
WHERE c.city IS NOT NULL GROUP BY c.city
