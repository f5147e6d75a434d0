WITH once AS (SELECT DISTINCT bid_id, visitor_id, advertiser_id, log_type FROM impressions WHERE visitor_id <> 'null'),
per_visitor AS (
  SELECT advertiser_id, visitor_id, count(*) FILTER (log_type = 1) AS frequency, count(*) FILTER (log_type = 2) AS clicks
  FROM once GROUP BY advertiser_id, visitor_id)
SELECT advertiser_id, frequency, count(*) AS visitors, count(*) FILTER (clicks > 0) AS clickers
FROM per_visitor WHERE frequency > 0 GROUP BY advertiser_id, frequency
