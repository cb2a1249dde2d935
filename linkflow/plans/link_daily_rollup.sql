-- Daily totals per link over merged groups with a known time.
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
), groups AS (
  SELECT event_time, link, SUM(vcount) AS vcount, SUM(w) AS weight,
    CASE WHEN SUM(w) <> 0 THEN SUM(a) / SUM(w) END AS vspeed
  FROM parts GROUP BY event_time, link
)
SELECT CAST(event_time AS DATE) AS event_date, link, CAST(COUNT(*) AS BIGINT) AS groups,
  CAST(SUM(vcount) AS BIGINT) AS vcount_total,
  CASE WHEN SUM(CASE WHEN vspeed IS NOT NULL THEN weight END) <> 0
       THEN SUM(CASE WHEN vspeed IS NOT NULL THEN vspeed * weight END) / SUM(CASE WHEN vspeed IS NOT NULL THEN weight END) END AS vspeed,
  CAST(MAX(vcount) AS BIGINT) AS peak_vcount,
  arg_min(event_time, (-vcount, event_time)) AS peak_time
FROM groups GROUP BY CAST(event_time AS DATE), link
