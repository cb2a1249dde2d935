-- Rows each tick's micro-batch holds when a run is replayed.
SELECT t.run_id, CAST(t.t // r.step AS BIGINT) AS batch_index, t.t, t.name, t.link, CAST(t.v AS FLOAT) AS speed
FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id
WHERE r.step > 0 AND t.t >= 0 AND t.t < r.duration AND t.t % r.step = 0
  AND (t.link IS NULL OR t.link <> 'waiting_at_origin_node')
