-- uses: routed_samples, current_uploads
SELECT athlete_id, date_trunc('week', date)::DATE AS week_start,
    count(DISTINCT activity_id) AS activity_count,
    count(*) FILTER (points = 1) / 60 AS z1_minutes,
    count(*) FILTER (points = 2) / 60 AS z2_minutes,
    count(*) FILTER (points = 3) / 60 AS z3_minutes,
    count(*) FILTER (points = 4) / 60 AS z4_minutes,
    count(*) FILTER (points = 5) / 60 AS z5_minutes,
    count(*) FILTER (points = 0) / 60 AS no_zone_minutes,
    count(*) FILTER (NOT has_hr OR heart_rate IS NULL) / count(*) AS imputed_share
FROM routed_samples
JOIN current_uploads USING (athlete_id, activity_id)
WHERE usable AND date IS NOT NULL
GROUP BY ALL
