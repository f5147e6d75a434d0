WITH rows AS (
  SELECT DISTINCT bid_id, log_type, visitor_id, advertiser_id, "timestamp",
         try_strptime("timestamp" || '000', '%Y%m%d%H%M%S%f') AS moment,
         strptime(regexp_extract(source_file, '[0-9]{8}'), '%Y%m%d')::DATE AS filed
  FROM impressions),
usable AS (
  SELECT * FROM rows
  WHERE regexp_full_match("timestamp", '[0-9]{17}') AND moment IS NOT NULL AND filed <= moment::DATE + 1),
matched AS (
  SELECT c.bid_id, i.bid_id AS impression_id,
         row_number() OVER (PARTITION BY c.bid_id ORDER BY i.moment DESC NULLS LAST, i.bid_id) AS place
  FROM usable c LEFT JOIN usable i ON c.visitor_id <> 'null' AND i.log_type = 1 AND i.visitor_id = c.visitor_id
    AND i.advertiser_id = c.advertiser_id AND i.moment BETWEEN c.moment - INTERVAL 24 HOUR AND c.moment
  WHERE c.log_type = 2)
SELECT u.bid_id AS click_id, u.advertiser_id, u."timestamp" AS clicked_at, m.impression_id
FROM usable u JOIN matched m ON m.bid_id = u.bid_id AND m.place = 1
