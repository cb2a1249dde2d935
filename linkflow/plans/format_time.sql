-- Stored time text, its parsed time and the zero-padded text of that time.
WITH docs AS (
  SELECT doc_id, time,
    CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time
  FROM link_stat_docs
)
SELECT doc_id, time, event_time, strftime(event_time, '%d/%m/%Y %H:%M:%S') AS padded FROM docs
