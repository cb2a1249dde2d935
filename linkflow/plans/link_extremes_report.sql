-- Fewest-vehicle and fastest merged (time, link) group between 01/01/2024 00:00:00 and 28/06/2024 23:59:59.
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
  FROM docs WHERE event_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-28 23:59:59'
), g AS (
  SELECT event_time, link, CAST(SUM(vcount) AS BIGINT) AS vcount, CASE WHEN SUM(w) <> 0 THEN SUM(a) / SUM(w) END AS vspeed
  FROM parts GROUP BY event_time, link
)
SELECT
  (SELECT arg_min({'link': link, 'vcount': vcount}, (vcount, event_time, link IS NOT NULL, COALESCE(link, ''))) FROM g) AS min_vcount_edge,
  (SELECT arg_min({'link': link, 'vspeed': vspeed}, (-vspeed, event_time, link IS NOT NULL, COALESCE(link, '')))
     FROM g WHERE vspeed IS NOT NULL AND NOT isnan(vspeed)) AS max_vspeed_edge
