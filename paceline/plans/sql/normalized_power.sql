-- uses: distinct_samples
SELECT athlete_id, activity_id, count(*) AS sample_count, avg(power) AS avg_power,
    CASE WHEN count(*) < 30 THEN avg(power) ELSE pow(avg(pow(rolling, 4)), 0.25) END AS np_power
FROM (
    SELECT *,
        avg(power) OVER (PARTITION BY athlete_id, activity_id ORDER BY seq ROWS 29 PRECEDING)
            AS rolling
    FROM distinct_samples
)
GROUP BY ALL
