WITH ua AS (
  SELECT city_id, user_agent,
    CASE WHEN contains(user_agent, 'Edge/') THEN 'EDGE'
         WHEN contains(user_agent, 'OPR/') OR contains(user_agent, 'Opera') THEN 'OPERA'
         WHEN regexp_matches(user_agent, 'MSIE [0-9]+\.') THEN 'IE' || regexp_extract(user_agent, 'MSIE ([0-9]+)\.', 1)
         WHEN contains(user_agent, 'Trident/7.0') THEN 'IE11'
         WHEN contains(user_agent, 'Firefox/') THEN 'FIREFOX'
         WHEN contains(user_agent, 'Chrome/') THEN 'CHROME'
         WHEN contains(user_agent, 'Mobile') AND contains(user_agent, 'Safari/') THEN 'MOBILE_SAFARI'
         WHEN contains(user_agent, 'Safari/') THEN 'SAFARI'
         ELSE 'UNKNOWN' END AS browser,
    CASE WHEN contains(user_agent, 'Windows NT 5.1') THEN 'WINDOWS_XP'
         WHEN contains(user_agent, 'Windows NT 6.1') THEN 'WINDOWS_7'
         WHEN contains(user_agent, 'Windows NT 6.2') THEN 'WINDOWS_8'
         WHEN contains(user_agent, 'Windows NT 6.3') THEN 'WINDOWS_81'
         WHEN contains(user_agent, 'Windows NT 10') THEN 'WINDOWS_10'
         WHEN contains(user_agent, 'Android') THEN 'ANDROID'
         WHEN contains(user_agent, 'iPad') THEN 'IOS_TABLET'
         WHEN contains(user_agent, 'iPhone') THEN 'IOS'
         WHEN contains(user_agent, 'Mac OS X') THEN 'MAC_OS_X'
         WHEN contains(user_agent, 'Linux') THEN 'LINUX'
         ELSE 'UNKNOWN' END AS os
  FROM impressions
  WHERE user_agent IS NOT NULL AND user_agent NOT IN ('', ' ')
),
labelled AS (
  SELECT *, CASE WHEN os LIKE 'WINDOWS%' OR os IN ('MAC_OS_X', 'LINUX') THEN 'COMPUTER'
                 WHEN os IN ('ANDROID', 'IOS') THEN 'MOBILE'
                 WHEN os = 'IOS_TABLET' THEN 'TABLET' ELSE 'UNKNOWN' END AS device
  FROM ua
),
counts AS (
  SELECT c.city, d.dimension, d.value, count(*) AS n
  FROM labelled l JOIN cities c ON l.city_id = c.city_id,
  LATERAL (VALUES ('browser', l.browser), ('os', l.os), ('device', l.device)) AS d(dimension, value)
  WHERE c.city IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT * FROM counts
