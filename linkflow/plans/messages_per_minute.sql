-- Messages per minute of send time, empty payloads and distinct payloads.
SELECT date_trunc('minute', timestamp) AS minute, CAST(COUNT(*) AS BIGINT) AS messages,
  CAST(SUM(CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS null_values,
  CAST(COUNT(DISTINCT CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN value END) AS BIGINT) AS distinct_payloads
FROM position_messages GROUP BY date_trunc('minute', timestamp)
