-- uses: labelled_blocks
SELECT athlete_id, interval_label,
    row_number() OVER (
        PARTITION BY athlete_id, interval_label
        ORDER BY avg_power DESC, duration DESC, activity_id, interval_id
    )::INTEGER AS place,
    activity_id, interval_id, start_time, duration, avg_power
FROM labelled_blocks
WHERE status = 1 AND avg_power IS NOT NULL
QUALIFY place <= 3
