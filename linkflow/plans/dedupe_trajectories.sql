-- One copy of each exactly repeated trajectory row.
SELECT DISTINCT run_id, name, dn, orig, dest, t, link, x, s, v FROM trajectories
