-- Fewest-vehicle and fastest link-instant of each date over merged groups.
WITH docs AS (
  SELECT *,
    CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time
  FROM link_stat_docs
), parts AS (
  SELECT event_time, link, vcount,
    CASE WHEN speed_n IS NULL THEN CASE WHEN isfinite(vspeed) THEN vcount ELSE 0 END ELSE speed_n END AS w,
    CASE WHEN speed_n IS NULL THEN CASE WHEN isfinite(vspeed) THEN vspeed * vcount ELSE 0.0 END
         WHEN speed_n = 0 THEN 0.0 ELSE speed_sum END AS a
  FROM docs WHERE event_time IS NOT NULL
), g AS (
  SELECT event_time, link, SUM(vcount) AS vcount, CASE WHEN SUM(w) <> 0 THEN SUM(a) / SUM(w) END AS vspeed
  FROM parts GROUP BY event_time, link
), lo AS (
  SELECT CAST(event_time AS DATE) AS d,
    arg_min({'link': link, 'vcount': vcount, 't': event_time}, (vcount, event_time, link IS NOT NULL, COALESCE(link, ''))) AS m
  FROM g GROUP BY CAST(event_time AS DATE)
), hi AS (
  SELECT CAST(event_time AS DATE) AS d,
    arg_min({'link': link, 'vspeed': vspeed, 't': event_time}, (-vspeed, event_time, link IS NOT NULL, COALESCE(link, ''))) AS m
  FROM g WHERE vspeed IS NOT NULL AND NOT isnan(vspeed) GROUP BY CAST(event_time AS DATE)
)
SELECT lo.d AS event_date, lo.m.link AS min_vcount_link, CAST(lo.m.vcount AS BIGINT) AS min_vcount, lo.m.t AS min_time,
  hi.m.link AS max_vspeed_link, hi.m.vspeed AS max_vspeed, hi.m.t AS max_time
FROM lo LEFT JOIN hi ON lo.d = hi.d
