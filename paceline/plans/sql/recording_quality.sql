WITH copies AS (
    SELECT athlete_id, activity_id, seq, ts, power, heart_rate, count(*) AS copies
    FROM samples
    GROUP BY ALL
), steps AS (
    SELECT *, epoch(ts)::BIGINT - lag(epoch(ts)::BIGINT IGNORE NULLS) OVER ride AS step,
        count(nullif(heart_rate, 0)) OVER ride AS pulses_so_far
    FROM copies
    WINDOW ride AS (PARTITION BY athlete_id, activity_id ORDER BY seq)
), dropouts AS (
    SELECT *, count(*) FILTER (coalesce(heart_rate, 0) = 0) OVER (
        PARTITION BY athlete_id, activity_id, pulses_so_far
    ) AS dropout
    FROM steps
)
SELECT athlete_id, activity_id, count(*) AS sample_count, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) - count(ts) AS null_ts, count(*) - count(power) AS null_power,
    count(*) - count(heart_rate) AS null_hr, count(*) FILTER (step > 1) AS pauses,
    coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS paused_seconds,
    count(*) FILTER (step = 0) AS stalled_steps, count(*) FILTER (step < 0) AS backward_steps,
    max(dropout) AS longest_hr_dropout
FROM dropouts
GROUP BY ALL
