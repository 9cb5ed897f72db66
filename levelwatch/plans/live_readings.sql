-- Readings of ultrasonic sensors in the 6 hours before the clock (no upper bound), with location.
-- 'İ' lower-cases to 'i' plus a combining dot under full Unicode case mapping.
SELECT r.reading_id,
       CAST(r.sensor_id AS VARCHAR) AS station_id,
       r.sensor_id,
       n.location_id,
       r.time_stamp AS time,
       CASE WHEN isnan(r.raw_value) THEN NULL ELSE r.raw_value END AS level_signal
FROM sensor_reading r
JOIN sensor s ON r.sensor_id = s.sensor_id
JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
JOIN sensor_node n ON s.node_id = n.node_id
WHERE r.time_stamp >= TIMESTAMPTZ '2025-03-02 18:00:00+00:00'
  AND contains(lower(replace(t.type_name, 'İ', 'i̇')), 'ultrasonic')
