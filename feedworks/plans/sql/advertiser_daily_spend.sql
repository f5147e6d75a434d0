SELECT advertiser_id,
  substr(timestamp, 1, 4) || '-' || substr(timestamp, 5, 2) || '-' || substr(timestamp, 7, 2) AS day,
  count(*) AS impressions,
  CAST(coalesce(sum(CASE WHEN regexp_matches(paying_price, '^-?[0-9]+$') THEN TRY_CAST(paying_price AS BIGINT) END), 0) AS BIGINT) AS spend
FROM impressions WHERE log_type = 1 GROUP BY 1, 2
