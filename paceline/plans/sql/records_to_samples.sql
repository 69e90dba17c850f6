-- uses: message_entries
WITH last_entries AS (
    FROM message_entries
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY athlete_id, source_file, message_seq, name)
)
SELECT athlete_id, source_file, row_number() OVER (file ORDER BY message_seq) - 1 AS seq,
    max(instant) FILTER (name = 'timestamp') AS ts,
    max(number) FILTER (name = 'power') AS power,
    max(number) FILTER (name = 'heart_rate') AS heart_rate,
    max(number) FILTER (name = 'cadence') AS cadence,
    sum(count(*) FILTER (name = 'heart_rate')) OVER file > 0 AS has_hr,
    coalesce(
        list({'name': name, 'value': value} ORDER BY name)
            FILTER (name NOT IN ('timestamp', 'power', 'heart_rate', 'cadence')),
        []
    ) AS extras
FROM (
    SELECT DISTINCT athlete_id, source_file, message_seq
    FROM file_messages
    WHERE message_name = 'record'
)
LEFT JOIN last_entries USING (athlete_id, source_file, message_seq)
GROUP BY athlete_id, source_file, message_seq
WINDOW file AS (PARTITION BY athlete_id, source_file)
