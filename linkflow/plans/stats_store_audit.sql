-- Quality counts of the statistics store per event date.
WITH docs AS (
  SELECT *,
    CASE WHEN regexp_full_match(time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time
  FROM link_stat_docs
), rowwise AS (
  SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS rows,
    SUM(CASE WHEN speed_n IS NULL THEN 1 ELSE 0 END) AS legacy_rows,
    SUM(CASE WHEN link IS NULL THEN 1 ELSE 0 END) AS null_link_rows,
    SUM(CASE WHEN event_time IS NOT NULL AND strftime(event_time, '%d/%m/%Y %H:%M:%S') <> time THEN 1 ELSE 0 END) AS unpadded_rows,
    SUM(CASE WHEN vspeed IS NULL OR isnan(vspeed) THEN 1 ELSE 0 END) AS null_speed_rows
  FROM docs GROUP BY CAST(event_time AS DATE)
), splits AS (
  SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS split_groups
  FROM (SELECT event_time, link FROM docs GROUP BY event_time, link HAVING COUNT(*) >= 2)
  GROUP BY CAST(event_time AS DATE)
), copies AS (
  SELECT CAST(ANY_VALUE(event_time) AS DATE) AS event_date, COUNT(*) - 1 AS extra
  FROM docs GROUP BY time, link, vcount, vspeed, speed_sum, speed_n HAVING COUNT(*) >= 2
)
SELECT r.event_date, CAST(r.rows AS BIGINT) AS rows, CAST(r.legacy_rows AS BIGINT) AS legacy_rows,
  CAST(r.null_link_rows AS BIGINT) AS null_link_rows, CAST(r.unpadded_rows AS BIGINT) AS unpadded_rows,
  CAST(COALESCE(s.split_groups, 0) AS BIGINT) AS split_groups,
  CAST(COALESCE((SELECT SUM(extra) FROM copies c WHERE c.event_date IS NOT DISTINCT FROM r.event_date), 0) AS BIGINT) AS copy_rows,
  CAST(r.null_speed_rows AS BIGINT) AS null_speed_rows
FROM rowwise r LEFT JOIN splits s ON r.event_date IS NOT DISTINCT FROM s.event_date
