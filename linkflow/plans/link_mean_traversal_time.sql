-- Traversal time per road link: count, mean, exact median and 95th percentile, free-flow time.
WITH t AS (
  SELECT t.run_id, t.name, t.t, t.link, r.step AS stp, l.link IS NOT NULL AS road
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id LEFT JOIN road_links l ON t.link = l.link
  WHERE t.t >= 0 AND t.t < r.duration AND t.link IS NOT NULL
), ticks AS (
  SELECT DISTINCT run_id, name, t, link, road, stp FROM t
), marked AS (
  SELECT *, CASE WHEN road AND (lag(link) OVER w IS NULL OR lag(link) OVER w <> link) THEN 1 ELSE 0 END AS st
  FROM ticks WINDOW w AS (PARTITION BY run_id, name ORDER BY t, link)
), numbered AS (
  SELECT *, SUM(st) OVER (PARTITION BY run_id, name ORDER BY t, link ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM marked
), trav AS (
  SELECT ANY_VALUE(link) AS link, MAX(t) - MIN(t) + ANY_VALUE(stp) AS dwell_s
  FROM numbered WHERE road GROUP BY run_id, name, seq
), ranked AS (
  SELECT link, dwell_s, row_number() OVER (PARTITION BY link ORDER BY dwell_s) AS rn, COUNT(*) OVER (PARTITION BY link) AS n
  FROM trav
)
SELECT k.link, CAST(MAX(k.n) AS BIGINT) AS traversals, AVG(k.dwell_s) AS mean_s,
  MIN(CASE WHEN k.rn * 2 >= k.n THEN k.dwell_s END) AS p50_s,
  MIN(CASE WHEN k.rn * 20 >= k.n * 19 THEN k.dwell_s END) AS p95_s,
  ANY_VALUE(l.length / l.free_flow_speed) AS free_flow_s,
  AVG(k.dwell_s) / ANY_VALUE(l.length / l.free_flow_speed) AS delay_ratio
FROM ranked k JOIN road_links l ON k.link = l.link GROUP BY k.link
