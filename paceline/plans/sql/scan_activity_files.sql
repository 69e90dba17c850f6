SELECT file_id, athlete_id, source_file,
    regexp_replace(source_file, '(?s)^(.+)\.[^.]*$', '\1') AS activity_id,
    translate(right(source_file, 4), 'FIT', 'fit') = '.fit' AS is_fit,
    path = source_file AS top_level, octet_length(content) AS size_bytes,
    nullif(min(file_id) OVER (PARTITION BY athlete_id, content), file_id) AS copy_of
FROM (SELECT *, string_split(path, '/')[-1] AS source_file FROM activity_files)
