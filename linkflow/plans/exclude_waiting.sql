-- Trajectory rows except those queued at their origin; null links stay.
SELECT run_id, name, dn, orig, dest, t, link, x, s, v FROM trajectories
WHERE link IS NULL OR link <> 'waiting_at_origin_node'
