-- Trajectory rows on a road link faster than the link's free-flow speed.
SELECT t.run_id, t.name, t.t, t.link, t.v, r.free_flow_speed, t.v - r.free_flow_speed AS excess
FROM trajectories t JOIN road_links r ON t.link = r.link
WHERE t.v IS NOT NULL AND NOT isnan(t.v) AND t.v > r.free_flow_speed
