-- uses: labelled_blocks, detect_intervals
SELECT athlete_id, activity_id, interval_id, status, start_time, duration, rest, avg_power,
    np_power, decoupling, ef, interval_label, origin
FROM (
    SELECT *, 'detected' AS origin FROM detect_intervals
    UNION ALL BY NAME
    SELECT *, 'stored' AS origin
    FROM labelled_blocks
    ANTI JOIN detect_intervals USING (athlete_id, activity_id)
)
