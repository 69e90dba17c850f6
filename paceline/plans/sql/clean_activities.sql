-- uses: typed_uploads, threshold_candidates
WITH fills AS (
    SELECT athlete_id, activity_id,
        max(earlier) FILTER (measure = 'threshold_power') AS filled_power,
        max(coalesce(earlier, latest)) FILTER (measure = 'thhr') AS filled_thhr,
        max(coalesce(earlier, latest)) FILTER (measure = 'vo2max') AS filled_vo2max
    FROM threshold_candidates
    GROUP BY ALL
)
SELECT athlete_id, activity_id, upload_id, source_file, start_time, date,
    strftime(timezone('UTC', start_time), '%H:%M:%S') AS start_clock,
    activity_type, activity_cat,
    CASE WHEN indoor THEN 20
        WHEN activity_type = 'unknown' THEN 10
        WHEN outdoor THEN coalesce(avg_temperature, temperature)
        ELSE avg_temperature END AS avg_temperature,
    CASE WHEN total_distance > 100 THEN floor((total_distance + 5) / 10) / 100
        ELSE total_distance END AS distance_km,
    total_ascent, avg_speed, avg_power, normalized_power, max_power,
    CAST(coalesce(threshold_power, filled_power) AS INTEGER) AS threshold_power,
    avg_cadence, avg_heart_rate, max_heart_rate, manufacturer,
    coalesce(unknown_0, filled_vo2max) AS vo2max, unknown_1 AS age,
    CAST(coalesce(unknown_11, filled_thhr) AS INTEGER) AS thhr
FROM typed_uploads
LEFT JOIN fills USING (athlete_id, activity_id)
LEFT JOIN month_temperatures ON month_no = month(date)
