-- uses: distinct_samples
WITH halved AS (
    SELECT *, count(*) OVER ride AS sample_count,
        row_number() OVER (ride ORDER BY seq) > (count(*) OVER ride) // 2 AS is_second
    FROM distinct_samples
    WINDOW ride AS (PARTITION BY athlete_id, activity_id)
), halves AS (
    SELECT athlete_id, activity_id, sample_count, is_second, nullif(avg(heart_rate), 0) AS pulse,
        pow(avg(pow(rolling, 4)) FILTER (sample_count >= 60), 0.25) AS np_power
    FROM (
        SELECT *, avg(power) OVER (
            PARTITION BY athlete_id, activity_id, is_second ORDER BY seq ROWS 29 PRECEDING
        ) AS rolling
        FROM halved
    )
    GROUP BY ALL
)
SELECT athlete_id, activity_id, sample_count,
    max(np_power / pulse) FILTER (NOT is_second) AS ef_first,
    max(np_power / pulse) FILTER (is_second) AS ef_second,
    CASE WHEN sample_count < 60 OR count(pulse) < 2 OR ef_first = 0 THEN 0
        ELSE 100 * (ef_first - ef_second) / ef_first END AS decoupling
FROM halves
GROUP BY athlete_id, activity_id, sample_count
