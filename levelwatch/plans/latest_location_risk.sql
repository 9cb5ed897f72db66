-- Latest stored prediction per location; ties broken by the greatest prediction id.
SELECT location_id, prediction_id, time_stamp,
       CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS risk_score,
       lower(regexp_replace(risk_level, '^\s+|\s+$', '', 'g')) AS risk_level,
       predicted_hazard_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY time_stamp DESC, prediction_id DESC) AS rn
  FROM prediction
  WHERE location_id IS NOT NULL
)
WHERE rn = 1
