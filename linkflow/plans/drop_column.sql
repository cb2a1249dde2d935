-- Trajectories without the platoon size.
SELECT run_id, name, orig, dest, t, link, x, s, v FROM trajectories
