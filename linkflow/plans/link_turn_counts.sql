-- Movements from each road link directly onto the next, per run.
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
)
SELECT tr.run_id, tr.link AS from_link, tr.next_link AS to_link, CAST(COUNT(*) AS BIGINT) AS movements,
  CAST(COUNT(DISTINCT tr.name) AS BIGINT) AS vehicles, ANY_VALUE(tr.to_node) AS via_node,
  ANY_VALUE(tr.to_node) = ANY_VALUE(n.from_node) AS connected
FROM tr JOIN road_links n ON tr.next_link = n.link
GROUP BY tr.run_id, tr.link, tr.next_link
