WITH readable AS (
  SELECT DISTINCT topic, try_cast(key AS BIGINT) AS k
  FROM messages
  WHERE regexp_full_match(key, '-?[0-9]+') AND regexp_full_match(value, '-?[0-9]+')
    AND try_cast(key AS BIGINT) >= 0 AND try_cast(value AS BIGINT) IS NOT NULL),
compared AS (
  SELECT topic, k, coalesce(lag(k) OVER (PARTITION BY topic ORDER BY k), -1) AS before FROM readable)
SELECT topic, before + 1 AS first_key, k - 1 AS last_key, k - before - 1 AS n
FROM compared WHERE k > before + 1
