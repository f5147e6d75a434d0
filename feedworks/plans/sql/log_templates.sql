WITH lines AS (
  SELECT file_name, line_no, [w FOR w IN regexp_split_to_array(line, '[ \t\n\r\f]+') IF w <> ''] AS words
  FROM log_lines),
placed AS (
  SELECT file_name, line_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM lines),
totals AS (SELECT len(words) AS n, count(*) AS total FROM lines GROUP BY 1),
masked AS (
  SELECT file_name, line_no, place,
         CASE WHEN count(*) OVER (PARTITION BY n, place, word) >= greatest(2, total / 10.0) THEN word ELSE '<*>' END AS word
  FROM placed JOIN totals USING (n)),
templates AS (
  SELECT file_name, line_no, string_agg(word, ' ' ORDER BY place) AS template FROM masked GROUP BY 1, 2)
SELECT template, count(*) AS lines, count(DISTINCT file_name) AS files FROM templates GROUP BY 1
