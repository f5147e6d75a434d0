WITH c AS (
  SELECT advertiser_id, count(*) FILTER (WHERE log_type = 1) AS impressions,
         count(*) FILTER (WHERE log_type = 2) AS clicks,
         count(*) FILTER (WHERE log_type = 3) AS conversions
  FROM impressions GROUP BY 1
)
SELECT *, CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr,
          CASE WHEN clicks > 0 THEN conversions / clicks END AS cvr
FROM c
