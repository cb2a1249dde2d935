-- One line per run: vehicles, completed trips, published rows, network speed, time span.
WITH t AS (
  SELECT t.*, r.duration AS dur, r.step AS stp,
    (r.step > 0 AND t.t >= 0 AND t.t < r.duration AND t.t % r.step = 0
      AND (t.link IS NULL OR t.link <> 'waiting_at_origin_node')) AS pub,
    l.link IS NOT NULL AS road
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id LEFT JOIN road_links l ON t.link = l.link
), agg AS (
  SELECT run_id, COUNT(DISTINCT name) AS vehicles,
    COUNT(DISTINCT CASE WHEN link = 'trip_end' THEN name END) AS completed,
    SUM(CASE WHEN link = 'waiting_at_origin_node' THEN 1 ELSE 0 END) AS waiting_rows,
    SUM(CASE WHEN pub THEN 1 ELSE 0 END) AS published_rows,
    AVG(CASE WHEN pub AND road AND v IS NOT NULL AND NOT isnan(v) THEN v END) AS mean_speed,
    MIN(t) AS first_t, MAX(t) AS last_t
  FROM t GROUP BY run_id
)
SELECT r.run_id, r.scenario, r.start_time, r.duration, r.step,
  CAST(COALESCE(a.vehicles, 0) AS BIGINT) AS vehicles, CAST(COALESCE(a.completed, 0) AS BIGINT) AS completed,
  CAST(COALESCE(a.waiting_rows, 0) AS BIGINT) AS waiting_rows, CAST(COALESCE(a.published_rows, 0) AS BIGINT) AS published_rows,
  a.mean_speed, a.first_t, a.last_t
FROM sim_runs r LEFT JOIN agg a ON r.run_id = a.run_id
