-- uses: message_entries
WITH files AS (
    SELECT athlete_id, source_file,
        max(message_seq) FILTER (message_name = 'session') AS last_session
    FROM file_messages
    GROUP BY ALL
), last_writes AS (
    SELECT e.*, list_position(['session', 'file_id', 'unknown_79'], message_name) AS turn
    FROM message_entries e
    JOIN files USING (athlete_id, source_file)
    WHERE turn > 0 AND (message_seq = last_session
        OR name NOT IN ('avg_speed', 'enhanced_avg_speed', 'total_ascent', 'enhanced_total_ascent'))
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, source_file, name
        ORDER BY turn DESC, message_seq DESC, entry_no DESC
    ) = 1
)
SELECT athlete_id, source_file,
    max(instant) FILTER (name = 'start_time') AS start_time,
    max(number) FILTER (name = 'avg_temperature') AS avg_temperature,
    max(value) FILTER (name = 'unknown_110') AS unknown_110,
    max(number) FILTER (name = 'total_distance') AS total_distance,
    coalesce(
        nullif(max(number) FILTER (name = 'enhanced_total_ascent'), 0),
        max(number) FILTER (name = 'total_ascent')
    ) AS total_ascent,
    coalesce(
        nullif(max(number) FILTER (name = 'avg_speed'), 0),
        max(number) FILTER (name = 'enhanced_avg_speed')
    ) AS avg_speed,
    max(number) FILTER (name = 'avg_power') AS avg_power,
    max(number) FILTER (name = 'normalized_power') AS normalized_power,
    max(number) FILTER (name = 'max_power') AS max_power,
    max(number) FILTER (name = 'threshold_power') AS threshold_power,
    max(number) FILTER (name = 'avg_cadence') AS avg_cadence,
    max(number) FILTER (name = 'avg_heart_rate') AS avg_heart_rate,
    max(number) FILTER (name = 'max_heart_rate') AS max_heart_rate,
    max(value) FILTER (name = 'manufacturer') AS manufacturer,
    max(number) FILTER (name = 'unknown_0') AS unknown_0,
    max(number) FILTER (name = 'unknown_1') AS unknown_1,
    max(number) FILTER (name = 'unknown_11') AS unknown_11
FROM files
LEFT JOIN last_writes USING (athlete_id, source_file)
GROUP BY ALL
