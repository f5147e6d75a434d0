SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE substr(timestamp, 1, 8) <> regexp_extract(source_file, '([0-9]{8})', 1)) AS late
FROM impressions GROUP BY 1 HAVING late > 0
