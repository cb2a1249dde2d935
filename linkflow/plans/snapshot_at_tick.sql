-- All rows at simulation second 300, renamed as published.
SELECT run_id, name, orig AS origin, dest AS destination, t AS time, link, x AS position, s AS spacing, v AS speed
FROM trajectories WHERE t = 300
