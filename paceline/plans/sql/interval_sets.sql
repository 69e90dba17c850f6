-- uses: labelled_blocks
WITH efforts AS (
    SELECT *,
        row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY interval_id)
        - row_number() OVER (
            PARTITION BY athlete_id, activity_id, interval_label ORDER BY interval_id
        ) AS run
    FROM labelled_blocks
    WHERE status = 1
)
SELECT athlete_id, activity_id, min(interval_id) AS first_interval_id, interval_label,
    count(*) AS repeats, sum(duration)::BIGINT AS work_seconds,
    list_avg(array_pop_back(list(rest ORDER BY interval_id))) AS mean_rest,
    avg(avg_power) AS mean_power,
    100 * (first(avg_power ORDER BY interval_id) - last(avg_power ORDER BY interval_id))
        / nullif(first(avg_power ORDER BY interval_id), 0) AS fade_percent
FROM efforts
GROUP BY athlete_id, activity_id, interval_label, run
HAVING count(*) >= 2
