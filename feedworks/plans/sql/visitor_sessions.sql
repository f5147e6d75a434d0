WITH once AS (
  SELECT DISTINCT bid_id, visitor_id, timestamp AS stamp, log_type,
    try_strptime(substr(timestamp, 1, 14), '%Y%m%d%H%M%S')
      + to_milliseconds(try_cast(substr(timestamp, 15) AS BIGINT)) AS moment
  FROM impressions
  WHERE visitor_id <> 'null' AND regexp_full_match(timestamp, '[0-9]{17}')),
marked AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER visits <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM once WHERE moment IS NOT NULL
  WINDOW visits AS (PARTITION BY visitor_id ORDER BY moment, bid_id)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY visitor_id ORDER BY moment, bid_id ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT visitor_id, min(stamp) AS started_at, max(stamp) AS ended_at,
  count(*) FILTER (log_type = 1) AS impressions, count(*) FILTER (log_type = 2) AS clicks,
  count(*) FILTER (log_type = 3) AS conversions
FROM numbered GROUP BY visitor_id, visit
