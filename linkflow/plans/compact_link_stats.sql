-- Stored partial rows merged into one row per (event_time, link).
WITH docs AS (
  SELECT *,
    CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time
  FROM link_stat_docs
), parts AS (
  SELECT event_time, link, vcount,
    CASE WHEN speed_n IS NULL THEN CASE WHEN isfinite(vspeed) THEN vcount ELSE 0 END ELSE speed_n END AS w,
    CASE WHEN speed_n IS NULL THEN CASE WHEN isfinite(vspeed) THEN vspeed * vcount ELSE 0.0 END
         WHEN speed_n = 0 THEN 0.0 ELSE speed_sum END AS a,
    speed_n IS NOT NULL AS ex
  FROM docs
)
SELECT event_time, link, strftime(event_time, '%d/%m/%Y %H:%M:%S') AS time, CAST(event_time AS DATE) AS event_date,
  CAST(SUM(vcount) AS BIGINT) AS vcount, CAST(COUNT(*) AS BIGINT) AS parts, CAST(SUM(w) AS BIGINT) AS weight,
  CASE WHEN SUM(w) <> 0 THEN SUM(a) / SUM(w) END AS vspeed, bool_and(ex) AS exact
FROM parts GROUP BY event_time, link
