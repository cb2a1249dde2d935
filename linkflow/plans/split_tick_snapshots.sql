-- Rows at ticks 0, 5, ..., 595, renamed as published, waiting rows and null links included.
SELECT run_id, name, orig AS origin, dest AS destination, t AS time, link, x AS position, s AS spacing, v AS speed
FROM trajectories WHERE t >= 0 AND t < 600 AND t % 5 = 0
