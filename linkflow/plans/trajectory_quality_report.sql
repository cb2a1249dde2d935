-- Per run: rows the publishing rules drop and rows breaking physical bounds.
WITH d AS (
  SELECT run_id, name, dn, orig, dest, t, link, x, s, v, COUNT(*) AS c
  FROM trajectories GROUP BY ALL
), j AS (
  SELECT d.*, r.duration, r.step, r.run_id IS NOT NULL AS known, l.link IS NOT NULL AS road, l.length
  FROM d LEFT JOIN sim_runs r ON d.run_id = r.run_id LEFT JOIN road_links l ON d.link = l.link
)
SELECT run_id, CAST(SUM(c) AS BIGINT) AS rows, CAST(SUM(c - 1) AS BIGINT) AS repeated_rows,
  CAST(SUM(CASE WHEN link = 'waiting_at_origin_node' THEN c ELSE 0 END) AS BIGINT) AS waiting,
  CAST(SUM(CASE WHEN link = 'trip_end' THEN c ELSE 0 END) AS BIGINT) AS trip_end,
  CAST(SUM(CASE WHEN link IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_link,
  CAST(SUM(CASE WHEN link IS NOT NULL AND link NOT IN ('waiting_at_origin_node', 'trip_end') AND NOT road THEN c ELSE 0 END) AS BIGINT) AS unknown_link,
  CASE WHEN bool_and(known) THEN CAST(SUM(CASE WHEN step <= 0 OR t % step <> 0 THEN c ELSE 0 END) AS BIGINT) END AS off_grid,
  CASE WHEN bool_and(known) THEN CAST(SUM(CASE WHEN t < 0 OR t >= duration THEN c ELSE 0 END) AS BIGINT) END AS past_horizon,
  CAST(SUM(CASE WHEN v IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_speed,
  CAST(SUM(CASE WHEN isnan(v) THEN c ELSE 0 END) AS BIGINT) AS nan_speed,
  CAST(SUM(CASE WHEN road AND (x IS NULL OR x < 0 OR x > length) THEN c ELSE 0 END) AS BIGINT) AS bad_position,
  NOT bool_and(known) AS missing_run
FROM j GROUP BY run_id
