WITH f AS (SELECT file_name, string_split(line, ',')[2] AS bid_date FROM bid_lines),
parts AS (
  SELECT *, TRY_CAST(string_split(bid_date, '-')[1] AS INTEGER) AS hh,
         TRY_CAST(string_split(bid_date, '-')[2] AS INTEGER) AS dd,
         TRY_CAST(string_split(bid_date, '-')[3] AS INTEGER) AS mm,
         TRY_CAST(string_split(bid_date, '-')[4] AS INTEGER) AS yy,
         coalesce(regexp_matches(bid_date, '^[0-9]+-[0-9]+-[0-9]+-[0-9]+$'), false) AS shaped
  FROM f
),
dated AS (
  SELECT file_name,
    CASE WHEN shaped AND hh BETWEEN 0 AND 23 AND mm BETWEEN 1 AND 12 AND yy BETWEEN 1 AND 9999
      AND dd >= 1 AND dd <= day(last_day(make_date(greatest(least(yy, 9999), 1), greatest(least(mm, 12), 1), 1)))
    THEN date_diff('day', make_date(yy, mm, dd), strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE) END AS late
  FROM parts
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE late > 0) AS late,
       CAST(max(late) FILTER (WHERE late > 0) AS INTEGER) AS max_days_late
FROM dated GROUP BY file_name HAVING count(*) FILTER (WHERE late > 0) > 0
