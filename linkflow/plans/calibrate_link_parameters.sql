-- 95th percentiles of free speeds and of standing densities for every road link, beside its settings.
WITH r AS (
  SELECT * FROM trajectories UNION SELECT * FROM jam_trajectories
), free AS (
  SELECT link, v, row_number() OVER w AS place, count(*) OVER (PARTITION BY link) AS n
  FROM r WHERE NOT isnan(v) AND NOT isnan(s) AND (s = -1 OR s >= 100) WINDOW w AS (PARTITION BY link ORDER BY v)
), standing AS (
  SELECT link, dn / s AS density, row_number() OVER w AS place, count(*) OVER (PARTITION BY link) AS n
  FROM r WHERE v = 0 AND s > 0 AND NOT isnan(s) WINDOW w AS (PARTITION BY link ORDER BY dn / s)
), speeds AS (
  SELECT link, max(n) AS n, min(v) FILTER (WHERE 20 * place >= 19 * n) AS estimate FROM free GROUP BY link
), densities AS (
  SELECT link, max(n) AS n, min(density) FILTER (WHERE 20 * place >= 19 * n) AS estimate FROM standing GROUP BY link
)
SELECT l.link, coalesce(f.n, 0) AS free_rows, f.estimate AS free_flow_estimate,
  coalesce(d.n, 0) AS standing_rows, d.estimate AS jam_density_estimate, l.free_flow_speed, l.jam_density
FROM road_links l LEFT JOIN speeds f ON f.link = l.link LEFT JOIN densities d ON d.link = l.link
