-- uses: distinct_samples
WITH steps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY athlete_id, activity_id ORDER BY ts) AS pause
    FROM distinct_samples
    WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 15 SECONDS) OVER (
        PARTITION BY athlete_id, activity_id ORDER BY ts
    ) AS session
    FROM steps
)
SELECT athlete_id, activity_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS sample_count,
    avg(power) AS avg_power
FROM numbered
GROUP BY athlete_id, activity_id, session
