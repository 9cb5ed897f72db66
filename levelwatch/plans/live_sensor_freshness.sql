-- Per ultrasonic sensor over the last 24 hours: readings, missing values, last time, minutes since it.
WITH d AS (
  SELECT r.sensor_id, r.time_stamp AS time,
         CASE WHEN isnan(r.raw_value) THEN NULL ELSE r.raw_value END AS raw_value
  FROM sensor_reading r
  JOIN sensor s ON r.sensor_id = s.sensor_id
  JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
  WHERE r.time_stamp >= TIMESTAMPTZ '2025-03-02 00:00:00+00:00'
    AND contains(lower(replace(t.type_name, 'İ', 'i̇')), 'ultrasonic')
)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE raw_value IS NULL) AS missing_values,
       max(time) AS last_time,
       (epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00:00') - epoch_us(max(time))) / 60000000.0 AS minutes_since_last
FROM d
GROUP BY sensor_id
