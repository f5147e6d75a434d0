SELECT bid_id, count(*) AS n FROM impressions GROUP BY 1 HAVING count(*) > 1
