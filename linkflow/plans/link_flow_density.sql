-- Density, flow and space-mean speed per (run, tick, road link), platoons weighted by size.
WITH g AS (
  SELECT t.run_id, t.t, t.link, l.length, l.lanes, l.jam_density, SUM(t.dn) AS vehicles,
    SUM(CASE WHEN t.v IS NOT NULL AND NOT isnan(t.v) THEN t.v * t.dn END) AS vw,
    SUM(CASE WHEN t.v IS NOT NULL AND NOT isnan(t.v) THEN t.dn END) AS w
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id JOIN road_links l ON t.link = l.link
  WHERE r.step > 0 AND t.t >= 0 AND t.t < r.duration AND t.t % r.step = 0
  GROUP BY t.run_id, t.t, t.link, l.length, l.lanes, l.jam_density
)
SELECT run_id, t, link, CAST(vehicles AS BIGINT) AS vehicles, vehicles / (length * lanes) AS density,
  CASE WHEN w > 0 THEN vw / w END AS speed,
  vehicles / (length * lanes) * CASE WHEN w > 0 THEN vw / w END AS flow,
  vehicles / (length * lanes) / jam_density AS occupancy
FROM g
