-- Sets of stored rows equal in every field but doc_id.
SELECT MIN(doc_id) AS first_doc_id, time, link, vcount, vspeed, speed_sum, speed_n,
  CAST(COUNT(*) AS BIGINT) AS copies, list_sort(list(doc_id)) AS doc_ids
FROM link_stat_docs
GROUP BY time, link, vcount, vspeed, speed_sum, speed_n
HAVING COUNT(*) >= 2
