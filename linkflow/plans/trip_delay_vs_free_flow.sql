-- Delay of each completed trip over the free-flow time of the route it drove.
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
  SELECT run_id, name, seq, ANY_VALUE(link) AS link, MAX(t) - MIN(t) + ANY_VALUE(stp) AS dwell_s
  FROM numbered WHERE road GROUP BY run_id, name, seq
), tr AS (
  SELECT trav.*, l.from_node, l.to_node, l.length / l.free_flow_speed AS free_s,
    lead(trav.link) OVER (PARTITION BY run_id, name ORDER BY seq) AS next_link
  FROM trav JOIN road_links l ON trav.link = l.link
), tt AS (
  SELECT t.*, r.step AS stp2, l.link IS NOT NULL AS road2
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id LEFT JOIN road_links l ON t.link = l.link
  WHERE t.t >= 0 AND t.t < r.duration
), o AS (
  SELECT run_id, name, arg_min(orig, (-n, orig)) AS orig
  FROM (SELECT run_id, name, orig, COUNT(*) AS n FROM tt GROUP BY run_id, name, orig) GROUP BY run_id, name
), d AS (
  SELECT run_id, name, arg_min(dest, (-n, dest)) AS dest
  FROM (SELECT run_id, name, dest, COUNT(*) AS n FROM tt GROUP BY run_id, name, dest) GROUP BY run_id, name
), times AS (
  SELECT run_id, name, MIN(CASE WHEN link = 'trip_end' THEN t END) - MIN(CASE WHEN road2 THEN t END) AS travel_s,
    MIN(CASE WHEN link = 'trip_end' THEN t END) IS NOT NULL AS completed
  FROM tt GROUP BY run_id, name
), free AS (
  SELECT run_id, name, SUM(free_s) AS free_flow_s FROM tr GROUP BY run_id, name
)
SELECT times.run_id, times.name, times.travel_s, free.free_flow_s, times.travel_s - free.free_flow_s AS delay_s,
  times.travel_s / free.free_flow_s AS delay_ratio
FROM times JOIN free USING (run_id, name) WHERE times.completed
