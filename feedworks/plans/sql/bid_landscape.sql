WITH won AS (
  SELECT DISTINCT bid_id, advertiser_id, try_cast(paying_price AS BIGINT) AS price FROM impressions
  WHERE log_type = 1 AND regexp_full_match(paying_price, '-?[0-9]+') AND try_cast(paying_price AS BIGINT) IS NOT NULL),
per_price AS (SELECT advertiser_id, price, count(*) AS n, sum(price) AS cost FROM won GROUP BY advertiser_id, price)
SELECT advertiser_id, price, (sum(n) OVER upwards)::BIGINT AS impressions, try_cast(sum(cost) OVER upwards AS BIGINT) AS spend
FROM per_price WINDOW upwards AS (PARTITION BY advertiser_id ORDER BY price)
