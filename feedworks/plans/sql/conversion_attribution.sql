WITH once AS (
  SELECT DISTINCT bid_id, visitor_id, advertiser_id, timestamp AS stamp, log_type, creative_id FROM impressions),
pairs AS (
  SELECT c.bid_id AS conversion_id, c.advertiser_id, c.stamp AS converted_at, t.bid_id AS touch_id,
    CASE t.log_type WHEN 2 THEN 'click' WHEN 1 THEN 'impression' END AS touch_type,
    t.stamp AS touched_at, t.creative_id,
    row_number() OVER (PARTITION BY c.bid_id ORDER BY t.stamp DESC NULLS LAST, t.log_type DESC, t.bid_id) AS place
  FROM once c LEFT JOIN once t
    ON t.log_type IN (1, 2) AND t.visitor_id = c.visitor_id AND t.visitor_id <> 'null'
    AND t.advertiser_id = c.advertiser_id AND t.stamp < c.stamp
  WHERE c.log_type = 3)
SELECT conversion_id, advertiser_id, converted_at, touch_id, touch_type, touched_at, creative_id
FROM pairs WHERE place = 1
