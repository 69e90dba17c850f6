-- uses: clean_activities
SELECT c.athlete_id, date, count(*) AS activity_count, sum(stored_load) AS etrimp,
    coalesce(sum(stored_load) FILTER (activity_cat = 'other'), 0) AS cross_load,
    avg(c.avg_temperature) AS avg_temperature, min(start_clock[1:2]::INTEGER) AS start_hour
FROM clean_activities c
JOIN activities_raw USING (upload_id)
WHERE date IS NOT NULL AND stored_load > 0
GROUP BY ALL
