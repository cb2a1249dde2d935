-- Per clock hour, the link with the highest merged speed over the hour (ties: link ascending).
WITH docs AS (
  SELECT *, CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time FROM link_stat_docs
), parts AS (
  SELECT event_time, link, vcount,
    CASE WHEN speed_n IS NULL THEN CASE WHEN isfinite(vspeed) THEN vcount ELSE 0 END ELSE speed_n END AS w,
    CASE WHEN speed_n IS NULL THEN CASE WHEN isfinite(vspeed) THEN vspeed * vcount ELSE 0.0 END
         WHEN speed_n = 0 THEN 0.0 ELSE speed_sum END AS a
  FROM docs
), g AS (
  SELECT event_time, link, SUM(vcount) AS vcount, SUM(w) AS weight, CASE WHEN SUM(w) <> 0 THEN SUM(a) / SUM(w) END AS vspeed
  FROM parts GROUP BY event_time, link
), h AS (
  SELECT date_trunc('hour', event_time) AS hour_start, link,
    CASE WHEN SUM(CASE WHEN vspeed IS NOT NULL AND NOT isnan(vspeed) THEN weight END) <> 0
         THEN SUM(CASE WHEN vspeed IS NOT NULL AND NOT isnan(vspeed) THEN vspeed * weight END)
              / SUM(CASE WHEN vspeed IS NOT NULL AND NOT isnan(vspeed) THEN weight END) END AS vspeed,
    CAST(SUM(vcount) AS BIGINT) AS vcount
  FROM g WHERE event_time IS NOT NULL AND link IS NOT NULL GROUP BY date_trunc('hour', event_time), link
)
SELECT hour_start, arg_min(link, (-vspeed, link)) AS link, MAX(vspeed) AS vspeed, arg_min(vcount, (-vspeed, link)) AS vcount
FROM h WHERE vspeed IS NOT NULL GROUP BY hour_start
