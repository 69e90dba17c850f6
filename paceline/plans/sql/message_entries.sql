-- The named entries of distinct messages, with their values read as numbers and as times.
SELECT *,
    CASE WHEN regexp_full_match(value, ' *-?[0-9]+(\.[0-9]+)? *')
        THEN TRY_CAST(value AS DOUBLE) END AS number,
    CASE WHEN regexp_full_match(value, ' *\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ *')
        THEN TRY_CAST(trim(value) AS TIMESTAMPTZ) END AS instant
FROM (
    SELECT athlete_id, source_file, message_seq, message_name,
        unnest(entries, recursive := true), generate_subscripts(entries, 1) AS entry_no
    FROM (SELECT DISTINCT * FROM file_messages)
)
WHERE name IS NOT NULL
