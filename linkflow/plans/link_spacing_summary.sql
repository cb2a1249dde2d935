-- Car-following gaps per road link over published rows.
WITH r AS (
  SELECT t.link, t.s
  FROM trajectories t JOIN sim_runs sr ON t.run_id = sr.run_id JOIN road_links l ON t.link = l.link
  WHERE sr.step > 0 AND t.t >= 0 AND t.t < sr.duration AND t.t % sr.step = 0
), gaps AS (
  SELECT link, s, row_number() OVER (PARTITION BY link ORDER BY s) AS rn, COUNT(*) OVER (PARTITION BY link) AS n
  FROM r WHERE s IS NOT NULL AND NOT isnan(s) AND s >= 0
), p10 AS (
  SELECT link, MIN(s) AS p10_spacing FROM gaps WHERE rn * 10 >= n GROUP BY link
)
SELECT r.link, CAST(SUM(CASE WHEN r.s = -1 THEN 1 ELSE 0 END) AS BIGINT) AS free_road_rows,
  CAST(COUNT(CASE WHEN r.s IS NOT NULL AND NOT isnan(r.s) AND r.s >= 0 THEN 1 END) AS BIGINT) AS gap_rows,
  AVG(CASE WHEN r.s IS NOT NULL AND NOT isnan(r.s) AND r.s >= 0 THEN r.s END) AS mean_spacing,
  ANY_VALUE(p.p10_spacing) AS p10_spacing,
  AVG(CASE WHEN r.s IS NOT NULL AND NOT isnan(r.s) AND r.s >= 0 THEN CASE WHEN r.s < 10 THEN 1.0 ELSE 0.0 END END) AS close_share
FROM r LEFT JOIN p10 p ON r.link = p.link GROUP BY r.link
