-- Stored predictions whose risk level differs from the band of their score.
WITH p AS (
  SELECT prediction_id, location_id, time_stamp,
         CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS risk_score,
         risk_level
  FROM prediction
), b AS (
  SELECT *, CASE WHEN risk_score IS NULL THEN NULL
                 WHEN risk_score < 0.35 THEN 'low'
                 WHEN risk_score < 0.65 THEN 'medium'
                 ELSE 'high' END AS expected_level
  FROM p
)
SELECT prediction_id, location_id, time_stamp, risk_score, risk_level, expected_level
FROM b
WHERE risk_level IS DISTINCT FROM expected_level
