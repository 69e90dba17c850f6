-- Each stored block once, with its label, efficiency factor and UTC date.
-- uses: label_ranges
SELECT b.*, CAST(timezone('UTC', start_time) AS DATE) AS date, np_power / nullif(avg_hr, 0) AS ef,
    coalesce(r.interval_label, 'Z1/Coast (Unclassified)') AS interval_label, r.priority
FROM (SELECT DISTINCT *, avg_power / coalesce(nullif(ftp, 0), 250) AS intensity FROM ride_blocks) b
LEFT JOIN label_ranges r ON intensity BETWEEN intensity_min AND intensity_max
    AND (r.priority IS NULL OR (duration BETWEEN duration_min AND duration_max
        AND rest BETWEEN rest_min AND rest_max AND cadence BETWEEN cadence_min AND cadence_max))
QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id, interval_id ORDER BY turn) = 1
