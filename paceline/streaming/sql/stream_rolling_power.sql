-- uses: distinct_samples
SELECT athlete_id, activity_id, to_timestamp(floor(epoch(ts) / 10) * 10 - earlier) AS span_start,
    count(*) AS sample_count, avg(power) AS avg_power, avg(heart_rate) AS avg_hr,
    max(power) AS max_power
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM distinct_samples WHERE ts IS NOT NULL)
GROUP BY ALL
