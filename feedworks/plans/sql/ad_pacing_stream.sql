WITH rows AS (
  SELECT DISTINCT bid_id, log_type, advertiser_id, paying_price, "timestamp",
         try_strptime("timestamp" || '000', '%Y%m%d%H%M%S%f') AS moment,
         strptime(regexp_extract(source_file, '[0-9]{8}'), '%Y%m%d')::DATE AS filed
  FROM impressions),
hours AS (
  SELECT advertiser_id, strftime(moment, '%Y-%m-%d %H') AS hour, count(*) FILTER (log_type = 1) AS impressions,
         count(*) FILTER (log_type = 2) AS clicks,
         coalesce(sum(CASE WHEN regexp_full_match(paying_price, '-?[0-9]+') THEN try_cast(paying_price AS BIGINT) END)
           FILTER (log_type = 1), 0)::BIGINT AS spend
  FROM rows
  WHERE regexp_full_match("timestamp", '[0-9]{17}') AND moment IS NOT NULL AND filed <= moment::DATE
  GROUP BY ALL)
SELECT *, sum(spend) OVER (PARTITION BY advertiser_id, hour[:10] ORDER BY hour)::BIGINT AS spend_today FROM hours
