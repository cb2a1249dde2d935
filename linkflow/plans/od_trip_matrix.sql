-- Origin-destination matrix over trips (most frequent orig and dest, ties to the smallest text).
WITH t AS (
  SELECT t.*, r.step AS stp, l.link IS NOT NULL AS road
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id LEFT JOIN road_links l ON t.link = l.link
  WHERE t.t >= 0 AND t.t < r.duration
), o AS (
  SELECT run_id, name, arg_min(orig, (-n, orig)) AS orig
  FROM (SELECT run_id, name, orig, COUNT(*) AS n FROM t GROUP BY run_id, name, orig) GROUP BY run_id, name
), d AS (
  SELECT run_id, name, arg_min(dest, (-n, dest)) AS dest
  FROM (SELECT run_id, name, dest, COUNT(*) AS n FROM t GROUP BY run_id, name, dest) GROUP BY run_id, name
), trips AS (
  SELECT run_id, name,
    ANY_VALUE(stp) * COUNT(DISTINCT CASE WHEN link = 'waiting_at_origin_node' THEN t END) AS waiting_s,
    MIN(CASE WHEN link = 'trip_end' THEN t END) - MIN(CASE WHEN road THEN t END) AS travel_s,
    MIN(CASE WHEN link = 'trip_end' THEN t END) IS NOT NULL AS completed
  FROM t GROUP BY run_id, name
), j AS (
  SELECT o.orig, d.dest, trips.* FROM trips JOIN o USING (run_id, name) JOIN d USING (run_id, name)
), ranked AS (
  SELECT orig, dest, travel_s, row_number() OVER (PARTITION BY orig, dest ORDER BY travel_s) AS rn,
    COUNT(*) OVER (PARTITION BY orig, dest) AS n
  FROM j WHERE completed AND travel_s IS NOT NULL
), p95 AS (
  SELECT orig, dest, MIN(travel_s) AS p95_travel_s FROM ranked WHERE rn * 20 >= n * 19 GROUP BY orig, dest
)
SELECT j.orig, j.dest, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(CASE WHEN completed THEN 1 ELSE 0 END) AS BIGINT) AS completed,
  SUM(CASE WHEN completed THEN 1 ELSE 0 END) / COUNT(*) AS completion_rate,
  AVG(CASE WHEN completed THEN travel_s END) AS mean_travel_s,
  ANY_VALUE(p.p95_travel_s) AS p95_travel_s, AVG(waiting_s) AS mean_waiting_s
FROM j LEFT JOIN p95 p ON j.orig = p.orig AND j.dest = p.dest GROUP BY j.orig, j.dest
