-- uses: routed_samples, current_uploads
SELECT athlete_id, activity_id, route, coalesce(score, stored_load, 10) AS etrimp,
    CASE WHEN score IS NOT NULL THEN 'samples'
        WHEN stored_load IS NOT NULL THEN 'stored'
        ELSE 'default' END AS origin
FROM route_activities
JOIN current_uploads USING (athlete_id, activity_id)
LEFT JOIN (
    SELECT athlete_id, activity_id, round(sum(points) / 60, 2) AS score
    FROM routed_samples
    WHERE usable
    GROUP BY ALL
) USING (athlete_id, activity_id)
