-- Every trajectory row, as the CSV export must read back.
SELECT run_id, name, dn, orig, dest, t, link, x, s, v FROM trajectories
