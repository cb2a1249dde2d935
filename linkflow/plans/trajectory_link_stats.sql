-- Vehicle count and mean speed per run, simulation second and link, over published rows.
SELECT t.run_id, t.t, t.link, r.start_time + t.t * INTERVAL 1 SECOND AS event_time,
  CAST(COUNT(*) AS BIGINT) AS vcount, CAST(COUNT(t.v) AS BIGINT) AS speed_n,
  AVG(CAST(CAST(t.v AS FLOAT) AS DOUBLE)) AS vspeed
FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id
WHERE r.step > 0 AND t.t >= 0 AND t.t < r.duration AND t.t % r.step = 0
  AND (t.link IS NULL OR t.link <> 'waiting_at_origin_node')
GROUP BY t.run_id, t.t, t.link, r.start_time
