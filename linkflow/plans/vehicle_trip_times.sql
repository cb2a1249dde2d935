-- Per trip: origin, destination, waiting, departure, arrival and travel time, links visited.
WITH t AS (
  SELECT t.*, r.step AS stp, l.link IS NOT NULL AS road
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id LEFT JOIN road_links l ON t.link = l.link
  WHERE t.t >= 0 AND t.t < r.duration
), modes AS (
  SELECT run_id, name,
    arg_min(orig, (-n_o, orig)) AS orig
  FROM (SELECT run_id, name, orig, COUNT(*) AS n_o FROM t GROUP BY run_id, name, orig) GROUP BY run_id, name
), dmodes AS (
  SELECT run_id, name, arg_min(dest, (-n_d, dest)) AS dest
  FROM (SELECT run_id, name, dest, COUNT(*) AS n_d FROM t GROUP BY run_id, name, dest) GROUP BY run_id, name
), agg AS (
  SELECT run_id, name,
    CAST(ANY_VALUE(stp) * COUNT(DISTINCT CASE WHEN link = 'waiting_at_origin_node' THEN t END) AS BIGINT) AS waiting_s,
    MIN(CASE WHEN road THEN t END) AS depart_t,
    MIN(CASE WHEN link = 'trip_end' THEN t END) AS arrive_t,
    CAST(COUNT(DISTINCT CASE WHEN road THEN link END) AS BIGINT) AS links
  FROM t GROUP BY run_id, name
)
SELECT a.run_id, a.name, m.orig, d.dest, a.waiting_s, a.depart_t, a.arrive_t, a.arrive_t - a.depart_t AS travel_s,
  a.arrive_t IS NOT NULL AS completed, a.links
FROM agg a JOIN modes m USING (run_id, name) JOIN dmodes d USING (run_id, name)
