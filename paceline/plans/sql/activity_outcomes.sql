-- What became of every activity that has a summary, samples or both.
-- uses: route_activities, current_uploads
SELECT athlete_id, activity_id, route, default_ftp, default_thhr, upload_id, stored_load,
    coalesce(recorded, 0) AS sample_count,
    CASE WHEN upload_id IS NULL THEN 'no_summary'
        WHEN recorded IS NULL THEN 'no_samples'
        WHEN route = 'power' AND powered = 0 THEN 'no_power'
        ELSE 'scored' END AS outcome
FROM route_activities
JOIN current_uploads USING (athlete_id, activity_id)
FULL JOIN (
    SELECT athlete_id, activity_id, count(DISTINCT seq) AS recorded, count(power) AS powered
    FROM samples
    GROUP BY ALL
) USING (athlete_id, activity_id)
