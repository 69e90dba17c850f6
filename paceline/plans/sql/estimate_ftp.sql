-- uses: ride_efforts, current_uploads
SELECT athlete_id, activity_id, date, max(mean_power) AS best_20min,
    0.95e0 * max(max(mean_power)) OVER (
        PARTITION BY athlete_id ORDER BY date RANGE INTERVAL 41 DAYS PRECEDING
    ) AS estimated_ftp,
    ftp AS recorded_ftp
FROM ride_efforts
JOIN current_uploads USING (athlete_id, activity_id)
WHERE seconds = 1200 AND date IS NOT NULL
GROUP BY athlete_id, activity_id, date, ftp
