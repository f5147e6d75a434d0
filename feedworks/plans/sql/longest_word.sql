WITH t AS (
  SELECT unnest(list_concat(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> ''), [''])) AS word
  FROM log_lines
)
SELECT CAST(octet_length(encode(word)) AS INTEGER) AS length, word FROM t
ORDER BY length DESC, word LIMIT 1
