-- Locations with a stored prediction at or after the clock (2025-03-03 00:00 UTC) minus 5 minutes.
SELECT location_id, max(time_stamp) AS latest_time_stamp, count(*) AS predictions
FROM prediction
WHERE time_stamp >= TIMESTAMPTZ '2025-03-02 23:55:00+00:00' AND location_id IS NOT NULL
GROUP BY location_id
