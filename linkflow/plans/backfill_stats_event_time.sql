-- Stored rows with parsed time, its date and whether it parsed.
SELECT doc_id, time, link, vcount, vspeed, speed_sum, speed_n, CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time,
  CAST(CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS DATE) AS event_date, (CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END) IS NOT NULL AS time_ok
FROM link_stat_docs
