-- Stored rows whose parsed time lies between 01/01/2024 00:00:00 and 28/06/2024 23:59:59 inclusive.
WITH docs AS (
  SELECT *,
    CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time
  FROM link_stat_docs
)
SELECT doc_id, time, link, vcount, vspeed, speed_sum, speed_n, event_time, CAST(event_time AS DATE) AS event_date
FROM docs WHERE event_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-28 23:59:59'
