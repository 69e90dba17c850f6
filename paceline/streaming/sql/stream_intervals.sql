-- uses: detect_intervals
SELECT athlete_id, activity_id, interval_id, status, duration, rest, avg_power, interval_label
FROM detect_intervals
