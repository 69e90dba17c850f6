-- uses: activity_outcomes
SELECT athlete_id, route, outcome, count(*) AS activity_count,
    sum(sample_count)::BIGINT AS sample_count,
    count(*) FILTER (default_ftp) AS default_ftp_count,
    count(*) FILTER (default_thhr) AS default_thhr_count
FROM activity_outcomes
WHERE outcome <> 'no_summary'
GROUP BY ALL
