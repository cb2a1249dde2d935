-- Vehicles waiting at each origin per run and tick.
WITH per_name AS (
  SELECT t.run_id, t.t, t.orig, t.name, MAX(t.dn) AS dn, r.start_time
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id
  WHERE t.link = 'waiting_at_origin_node' AND t.t >= 0 AND t.t < r.duration
  GROUP BY t.run_id, t.t, t.orig, t.name, r.start_time
)
SELECT run_id, t, orig, start_time + t * INTERVAL 1 SECOND AS event_time,
  CAST(COUNT(*) AS BIGINT) AS waiting_names, CAST(SUM(dn) AS BIGINT) AS waiting_vehicles
FROM per_name GROUP BY run_id, t, orig, start_time
