-- Road links ranked by merged mean speed relative to free-flow speed.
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
), per AS (
  SELECT g.link, l.free_flow_speed, CAST(COUNT(*) AS BIGINT) AS groups, CAST(SUM(vcount) AS BIGINT) AS vcount_total,
    CASE WHEN SUM(CASE WHEN vspeed IS NOT NULL AND NOT isnan(vspeed) THEN weight END) <> 0
         THEN SUM(CASE WHEN vspeed IS NOT NULL AND NOT isnan(vspeed) THEN vspeed * weight END)
              / SUM(CASE WHEN vspeed IS NOT NULL AND NOT isnan(vspeed) THEN weight END) END AS vspeed,
    AVG(CASE WHEN vspeed IS NOT NULL AND NOT isnan(vspeed) THEN CASE WHEN vspeed < 0.5 * l.free_flow_speed THEN 1.0 ELSE 0.0 END END) AS congested_share
  FROM g JOIN road_links l ON g.link = l.link GROUP BY g.link, l.free_flow_speed
)
SELECT link, groups, vcount_total, vspeed, vspeed / free_flow_speed AS speed_ratio, congested_share,
  CASE WHEN vspeed IS NOT NULL THEN CAST(1 + (SELECT COUNT(*) FROM per p2 WHERE p2.vspeed / p2.free_flow_speed < per.vspeed / per.free_flow_speed) AS BIGINT) END AS rank
FROM per
