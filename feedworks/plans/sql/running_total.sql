WITH d AS (
  SELECT topic, shard, position, CAST(key AS BIGINT) AS key, CAST(value AS BIGINT) AS value
  FROM messages
  WHERE regexp_matches(key, '^-?[0-9]+$') AND regexp_matches(value, '^-?[0-9]+$')
    AND TRY_CAST(key AS BIGINT) IS NOT NULL AND TRY_CAST(value AS BIGINT) IS NOT NULL
),
firsts AS (
  SELECT topic, key, arg_min(value, (shard, position)) AS value FROM d GROUP BY topic, key
),
run AS (
  SELECT topic, key, CAST(sum(value) OVER (PARTITION BY topic ORDER BY key
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
  FROM firsts
)
SELECT topic, key, total FROM run WHERE key % 1000 = 0
