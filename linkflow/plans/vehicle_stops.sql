-- Maximal runs of consecutive grid ticks a trip spends with all rows at speed zero on one road link.
WITH rows AS (
  SELECT t.run_id, t.name, t.t, t.link, t.x, t.v, r.step AS stp
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id JOIN road_links l ON t.link = l.link
  WHERE r.step > 0 AND t.t >= 0 AND t.t < r.duration AND t.t % r.step = 0
), per_tick AS (
  SELECT run_id, name, link, t, ANY_VALUE(stp) AS stp, MIN(x) AS min_x,
    bool_and(COALESCE(v = 0, false)) AS all_zero
  FROM rows GROUP BY run_id, name, link, t
), stopped AS (
  SELECT *, t // stp - row_number() OVER (PARTITION BY run_id, name, link ORDER BY t) AS island
  FROM per_tick WHERE all_zero
)
SELECT run_id, name, MIN(t) AS start_t, link, MAX(t) AS end_t, MAX(t) - MIN(t) + ANY_VALUE(stp) AS stop_s,
  list(min_x ORDER BY t)[1] AS position
FROM stopped GROUP BY run_id, name, link, island
