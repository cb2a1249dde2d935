-- Publishing rules, statistics per (time, link) across runs, then extremes between 01/01/2024 00:00:00 and 28/06/2024 23:59:59.
WITH p AS (
  SELECT t.link, t.v, r.start_time + t.t * INTERVAL 1 SECOND AS event_time
  FROM trajectories t JOIN sim_runs r ON t.run_id = r.run_id
  WHERE r.step > 0 AND t.t >= 0 AND t.t < r.duration AND t.t % r.step = 0
    AND (t.link IS NULL OR t.link <> 'waiting_at_origin_node')
), g AS (
  SELECT event_time, link, CAST(COUNT(*) AS BIGINT) AS vcount, AVG(CAST(CAST(v AS FLOAT) AS DOUBLE)) AS vspeed
  FROM p WHERE event_time BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-28 23:59:59+00'
  GROUP BY event_time, link
)
SELECT
  (SELECT arg_min({'link': link, 'vcount': vcount}, (vcount, event_time, link IS NOT NULL, COALESCE(link, ''))) FROM g) AS min_vcount_edge,
  (SELECT arg_min({'link': link, 'vspeed': vspeed}, (-vspeed, event_time, link IS NOT NULL, COALESCE(link, '')))
     FROM g WHERE vspeed IS NOT NULL AND NOT isnan(vspeed)) AS max_vspeed_edge
