-- Vehicles that ask to depart per run, origin, destination and half minute.
WITH t AS (
  SELECT t.* FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id WHERE t.t >= 0 AND t.t < r.duration
), origins AS (
  SELECT run_id, name, arg_min(orig, (-n, orig)) AS start
  FROM (SELECT run_id, name, orig, count(*) AS n FROM t GROUP BY ALL) GROUP BY run_id, name
), destinations AS (
  SELECT run_id, name, arg_min(dest, (-n, dest)) AS dest
  FROM (SELECT run_id, name, dest, count(*) AS n FROM t GROUP BY ALL) GROUP BY run_id, name
), trips AS (
  SELECT run_id, name, min(t) // 30 * 30 AS time_start, max(dn) AS size FROM t GROUP BY run_id, name
)
SELECT run_id, start, dest, time_start, time_start + 30 AS time_end,
  CAST(sum(size) AS BIGINT) AS vehicles, sum(size) / 30 AS demand
FROM trips JOIN origins USING (run_id, name) JOIN destinations USING (run_id, name)
GROUP BY run_id, start, dest, time_start
