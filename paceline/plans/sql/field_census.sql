-- uses: message_entries
SELECT message_name, name AS field_name, count(*) AS entry_count,
    count(DISTINCT (athlete_id, source_file)) AS file_count,
    count(DISTINCT athlete_id) AS athlete_count, count(*) - count(value) AS null_count,
    count(number) AS number_count, min(number) AS min_number, max(number) AS max_number,
    max(length(value))::INTEGER AS max_length
FROM message_entries
GROUP BY ALL
