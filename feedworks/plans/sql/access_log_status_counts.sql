WITH p AS (
  SELECT CAST(CAST(strptime(regexp_extract(line, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):', 1), '%d/%b/%Y') AS DATE) AS VARCHAR) AS day,
         regexp_extract(line, '" ([0-9]{3}) ', 1) AS status,
         coalesce(TRY_CAST(nullif(regexp_extract(line, '" [0-9]{3} ([0-9]+)', 1), '') AS BIGINT), 0) AS bytes
  FROM log_lines
)
SELECT day, status, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM p WHERE status <> '' GROUP BY day, status
