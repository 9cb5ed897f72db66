-- Daily summary of stored predictions per location (NULL location is its own group).
SELECT location_id,
       CAST(timezone('UTC', time_stamp) AS DATE) AS day,
       count(*) AS predictions,
       count(*) FILTER (WHERE lower(regexp_replace(risk_level, '^\s+|\s+$', '', 'g')) = 'high') AS high_count,
       max(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) AS max_score,
       min(time_stamp) AS first_time,
       max(time_stamp) AS last_time
FROM prediction
GROUP BY location_id, CAST(timezone('UTC', time_stamp) AS DATE)
