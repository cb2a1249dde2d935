-- Vehicles on links, waiting and finished at every grid tick of every run.
WITH grid AS (
  SELECT run_id, step, duration, UNNEST(range(0, duration, step)) AS t FROM sim_runs WHERE step > 0 AND duration > 0
), tr AS (
  SELECT t.*, l.link IS NOT NULL AS road FROM trajectories t LEFT JOIN road_links l ON t.link = l.link
), at_tick AS (
  SELECT run_id, t,
    COUNT(DISTINCT CASE WHEN road THEN name END) AS on_network,
    COUNT(DISTINCT CASE WHEN link = 'waiting_at_origin_node' THEN name END) AS waiting,
    AVG(CASE WHEN road AND v IS NOT NULL AND NOT isnan(v) THEN v END) AS mean_speed
  FROM tr GROUP BY run_id, t
), ends AS (
  SELECT run_id, name, MIN(t) AS e FROM tr WHERE link = 'trip_end' GROUP BY run_id, name
)
SELECT g.run_id, g.t, CAST(COALESCE(a.on_network, 0) AS BIGINT) AS on_network, CAST(COALESCE(a.waiting, 0) AS BIGINT) AS waiting,
  CAST((SELECT COUNT(*) FROM ends e WHERE e.run_id = g.run_id AND e.e <= g.t) AS BIGINT) AS finished,
  a.mean_speed
FROM grid g LEFT JOIN at_tick a ON g.run_id = a.run_id AND g.t = a.t
