-- uses: labelled_blocks, route_activities
WITH corrected AS (
    SELECT athlete_id, activity_id, interval_id, duration, rest, cadence,
        interval_label AS old_label, coalesce(avg_power / a.ftp, b.intensity) AS intensity
    FROM labelled_blocks b
    LEFT JOIN route_activities a USING (athlete_id, activity_id)
), relabelled AS (
    SELECT corrected.*, coalesce(r.interval_label, 'Z1/Coast (Unclassified)') AS new_label
    FROM corrected
    LEFT JOIN label_ranges r ON intensity BETWEEN intensity_min AND intensity_max
        AND (r.priority IS NULL OR (duration BETWEEN duration_min AND duration_max
            AND rest BETWEEN rest_min AND rest_max AND cadence BETWEEN cadence_min AND cadence_max))
    QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id, interval_id ORDER BY turn) = 1
)
SELECT old_label, new_label, count(*) AS block_count, sum(duration)::BIGINT AS seconds,
    count(DISTINCT (athlete_id, activity_id)) AS ride_count,
    count(DISTINCT athlete_id) AS athlete_count
FROM relabelled
GROUP BY ALL
