SELECT topic, shard, position, CAST(key AS BIGINT) AS key, CAST(value AS BIGINT) AS value, sent_at
FROM messages
WHERE regexp_matches(key, '^-?[0-9]+$') AND regexp_matches(value, '^-?[0-9]+$')
  AND TRY_CAST(key AS BIGINT) IS NOT NULL AND TRY_CAST(value AS BIGINT) IS NOT NULL
