-- uses: labelled_blocks
SELECT athlete_id, date_trunc('week', date)::DATE AS week_start, interval_label,
    count(*) AS block_count, sum(duration)::BIGINT AS seconds, avg(ef) AS mean_ef
FROM labelled_blocks
WHERE date IS NOT NULL
GROUP BY ALL
