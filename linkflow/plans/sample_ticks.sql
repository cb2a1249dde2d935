-- Trajectory rows on their run's tick grid below the horizon.
SELECT t.run_id, t.name, t.dn, t.orig, t.dest, t.t, t.link, t.x, t.s, t.v
FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id
WHERE r.step > 0 AND t.t >= 0 AND t.t < r.duration AND t.t % r.step = 0
