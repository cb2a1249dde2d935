-- Continuous stays of a trip on one road link.
WITH t AS (
  SELECT t.run_id, t.name, t.t, t.link, t.v, r.step AS stp, l.link IS NOT NULL AS road
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id LEFT JOIN road_links l ON t.link = l.link
  WHERE t.t >= 0 AND t.t < r.duration AND t.link IS NOT NULL
), ticks AS (
  SELECT run_id, name, t, link, road, stp,
    SUM(CASE WHEN v IS NOT NULL AND NOT isnan(v) THEN v END) AS vs,
    COUNT(CASE WHEN v IS NOT NULL AND NOT isnan(v) THEN 1 END) AS vn
  FROM t GROUP BY run_id, name, t, link, road, stp
), marked AS (
  SELECT *, CASE WHEN road AND (lag(link) OVER w IS NULL OR lag(link) OVER w <> link) THEN 1 ELSE 0 END AS st
  FROM ticks WINDOW w AS (PARTITION BY run_id, name ORDER BY t, link)
), numbered AS (
  SELECT *, SUM(st) OVER (PARTITION BY run_id, name ORDER BY t, link ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM marked
)
SELECT run_id, name, CAST(seq AS INTEGER) AS seq, ANY_VALUE(link) AS link, MIN(t) AS entry_t, MAX(t) AS exit_t,
  CAST(COUNT(*) AS BIGINT) AS ticks, MAX(t) - MIN(t) + ANY_VALUE(stp) AS dwell_s,
  CASE WHEN SUM(vn) > 0 THEN SUM(vs) / SUM(vn) END AS mean_speed
FROM numbered WHERE road GROUP BY run_id, name, seq
