-- Longest runs of five-minute intervals in which a road link was slower than half its free-flow speed.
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
), intervals AS (
  SELECT g.link, l.free_flow_speed, CAST(floor(epoch(event_time) / 300) AS BIGINT) AS k, SUM(vcount) AS vcount,
    SUM(CASE WHEN NOT isnan(vspeed) THEN vspeed * weight END) / SUM(CASE WHEN NOT isnan(vspeed) THEN weight END) AS vspeed
  FROM g JOIN road_links l ON g.link = l.link WHERE event_time IS NOT NULL GROUP BY ALL
), slow AS (
  SELECT *, lag(k) OVER (PARTITION BY link ORDER BY k) AS before FROM intervals WHERE vspeed < 0.5 * free_flow_speed
), numbered AS (
  SELECT *, SUM(CASE WHEN before = k - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY link ORDER BY k) AS episode FROM slow
)
SELECT link, to_timestamp(MIN(k) * 300) AS start_time, to_timestamp((MAX(k) + 1) * 300) AS end_time,
  COUNT(*) AS intervals, CAST(SUM(vcount) AS BIGINT) AS vcount_total, MIN(vspeed) AS min_vspeed
FROM numbered GROUP BY link, episode
