-- Links whose queue of standing platoons fills them and reaches an upstream link that has a queue too.
WITH standing AS (
  SELECT DISTINCT s.run_id, s.t, s.link, s.x, s.name, l.length
  FROM (SELECT run_id, t, link, x, v, name FROM trajectories
        UNION ALL SELECT run_id, t, link, x, v, name FROM jam_trajectories) s
  JOIN road_links l ON s.link = l.link
  WHERE s.v = 0 AND s.x >= 0 AND s.x <= l.length
), gaps AS (
  SELECT *, lag(x) OVER (PARTITION BY run_id, t, link ORDER BY x DESC, name) AS ahead FROM standing
), marked AS (
  SELECT *, max(CASE WHEN ahead IS NULL THEN x < length - 90 ELSE ahead - x > 90 END)
    OVER (PARTITION BY run_id, t, link ORDER BY x DESC, name ROWS UNBOUNDED PRECEDING) AS broken
  FROM gaps
), queues AS (
  SELECT run_id, t, link, min(x) AS tail, count(DISTINCT name) AS platoons
  FROM marked WHERE NOT broken GROUP BY run_id, t, link
)
SELECT q.run_id, q.t, q.link, u.link AS upstream_link, q.platoons, b.platoons AS upstream_platoons,
  u.length - b.tail AS upstream_queue_m
FROM queues q
JOIN road_links d ON q.link = d.link
JOIN road_links u ON u.to_node = d.from_node AND u.from_node <> d.to_node
JOIN queues b ON b.run_id = q.run_id AND b.t = q.t AND b.link = u.link
WHERE q.tail <= 90
