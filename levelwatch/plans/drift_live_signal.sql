-- Raw values of ultrasonic sensors in the 24 hours before the clock, without the node join.
SELECT r.reading_id, r.sensor_id, r.time_stamp AS time,
       CASE WHEN isnan(r.raw_value) THEN NULL ELSE r.raw_value END AS raw_value
FROM sensor_reading r
JOIN sensor s ON r.sensor_id = s.sensor_id
JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
WHERE r.time_stamp >= TIMESTAMPTZ '2025-03-02 00:00:00+00:00'
  AND contains(lower(replace(t.type_name, 'İ', 'i̇')), 'ultrasonic')
