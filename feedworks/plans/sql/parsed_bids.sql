WITH f AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM bid_lines)
SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS motel_id, f[2] AS bid_date,
  f[3] AS hu, f[4] AS uk, f[5] AS nl, f[6] AS us, f[7] AS mx, f[8] AS au, f[9] AS ca, f[10] AS cn,
  f[11] AS kr, f[12] AS be, f[13] AS i, f[14] AS jp, f[15] AS "in", f[16] AS hn, f[17] AS gy, f[18] AS de
FROM f
