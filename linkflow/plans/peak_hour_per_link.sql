-- Hour of day with the most vehicle records per link (ties: earliest hour).
WITH docs AS (
  SELECT *,
    CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time
  FROM link_stat_docs
), hourly AS (
  SELECT link, CAST(hour(event_time) AS INTEGER) AS hour, SUM(vcount) AS vcount_total
  FROM docs WHERE event_time IS NOT NULL AND link IS NOT NULL
  GROUP BY link, hour(event_time)
)
SELECT link, arg_min(hour, (-vcount_total, hour)) AS peak_hour,
  CAST(MAX(vcount_total) AS BIGINT) AS vcount_total, MAX(vcount_total) / SUM(vcount_total) AS share
FROM hourly GROUP BY link
