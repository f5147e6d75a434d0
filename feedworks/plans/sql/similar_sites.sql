WITH audience AS (
  SELECT DISTINCT domain AS site, visitor_id FROM impressions WHERE log_type = 1 AND visitor_id <> 'null'),
sizes AS (SELECT site, count(*) AS visitors FROM audience GROUP BY site),
pairs AS (
  SELECT a.site, b.site AS similar_site, count(*) AS shared
  FROM audience a JOIN audience b ON a.visitor_id = b.visitor_id AND a.site <> b.site GROUP BY a.site, b.site),
compared AS (
  SELECT p.*, shared / (s.visitors + t.visitors - shared)::DOUBLE AS similarity
  FROM pairs p JOIN sizes s ON p.site = s.site JOIN sizes t ON p.similar_site = t.site)
SELECT site, position::INT AS position, similar_site, shared, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY similarity DESC, similar_site) AS position FROM compared)
WHERE position <= 5
