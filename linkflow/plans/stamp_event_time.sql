-- Trajectory rows with run start plus t seconds, as a timestamp and as day-first text.
SELECT t.run_id, t.name, t.dn, t.orig, t.dest, t.t, t.link, t.x, t.s, t.v,
  r.start_time + t.t * INTERVAL 1 SECOND AS event_time,
  strftime(r.start_time + t.t * INTERVAL 1 SECOND, '%d/%m/%Y %H:%M:%S') AS time
FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id
