-- Extremes over stored rows whose time text lies between the two bound texts as plain strings.
WITH rows AS (
  SELECT * FROM link_stat_docs WHERE time >= '01/01/2024 00:00:00' AND time <= '28/06/2024 23:59:59'
)
SELECT
  (SELECT arg_min({'link': link, 'vcount': vcount}, (vcount, time, link IS NOT NULL, COALESCE(link, ''))) FROM rows) AS min_vcount_edge,
  (SELECT arg_min({'link': link, 'vspeed': vspeed}, (-vspeed, time, link IS NOT NULL, COALESCE(link, '')))
     FROM rows WHERE vspeed IS NOT NULL AND NOT isnan(vspeed)) AS max_vspeed_edge
