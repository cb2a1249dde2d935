-- The trajectory table with its ten typed columns.
SELECT run_id, name, dn, orig, dest, t, link, x, s, v FROM trajectories
