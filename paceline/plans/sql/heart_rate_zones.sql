-- uses: routed_samples
SELECT athlete_id, activity_id, seq, filled_hr, 'z' || nullif(points, 0) AS hr_zone, points
FROM routed_samples
WHERE usable
