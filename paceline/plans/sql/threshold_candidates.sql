-- For each timed ride and threshold: its own reading and those that could stand in for it.
-- uses: typed_uploads
WITH rides AS (
    SELECT athlete_id, activity_id, start_time,
        unnest(['threshold_power', 'thhr', 'vo2max']) AS measure,
        unnest([threshold_power, unknown_11, unknown_0]) AS own
    FROM typed_uploads
    WHERE activity_cat = 'cycling' AND start_time IS NOT NULL
), readings AS (
    SELECT athlete_id, measure, start_time AS recorded_at, max(own) AS reading
    FROM rides
    WHERE own IS NOT NULL
    GROUP BY ALL
), newest AS (
    SELECT athlete_id, measure, arg_max(reading, recorded_at) AS reading FROM readings GROUP BY ALL
)
SELECT r.*, e.reading AS earlier, e.recorded_at AS earlier_at, l.reading AS later,
    l.recorded_at AS later_at, CASE WHEN l.reading IS NOT NULL THEN n.reading END AS latest
FROM rides r
ASOF LEFT JOIN readings e
    ON e.athlete_id = r.athlete_id AND e.measure = r.measure AND r.start_time > e.recorded_at
ASOF LEFT JOIN readings l
    ON l.athlete_id = r.athlete_id AND l.measure = r.measure AND r.start_time < l.recorded_at
LEFT JOIN newest n ON n.athlete_id = r.athlete_id AND n.measure = r.measure
