SELECT visitor_id, count(*) AS n FROM impressions GROUP BY 1 ORDER BY n DESC, visitor_id LIMIT 100
