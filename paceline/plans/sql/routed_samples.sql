-- Distinct samples of known activities, with thresholds, filled heart rate and points.
-- uses: distinct_samples, route_activities
SELECT *,
    CASE WHEN filled_hr <= 0 OR filled_hr > 250 THEN 0
        ELSE 1 + (filled_hr > 0.68e0 * thhr)::INTEGER + (filled_hr > 0.83e0 * thhr)::INTEGER
            + (filled_hr > 0.94e0 * thhr)::INTEGER + (filled_hr > 1.05e0 * thhr)::INTEGER
        END AS points
FROM (
    SELECT *,
        CASE WHEN has_hr THEN coalesce(heart_rate, 135) ELSE 0.54999e0 * thhr END AS filled_hr,
        route <> 'power' OR count(power) OVER (PARTITION BY athlete_id, activity_id) > 0 AS usable
    FROM distinct_samples
    JOIN route_activities USING (athlete_id, activity_id)
)
