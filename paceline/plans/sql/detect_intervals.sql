-- uses: block_samples, label_ranges
WITH halved AS (
    SELECT *,
        row_number() OVER (block ORDER BY seq) > (count(*) OVER block) // 2 AS is_second,
        avg(power) OVER (block ORDER BY seq ROWS 29 PRECEDING) AS rolling
    FROM block_samples
    WINDOW block AS (PARTITION BY athlete_id, activity_id, interval_id)
), halves AS (
    SELECT athlete_id, activity_id, interval_id, is_second, avg(filled_hr) AS pulse,
        pow(avg(pow(half_rolling, 4)), 0.25) / nullif(avg(filled_hr), 0) AS efficiency
    FROM (
        SELECT *, avg(power) OVER (
            PARTITION BY athlete_id, activity_id, interval_id, is_second
            ORDER BY seq ROWS 29 PRECEDING
        ) AS half_rolling
        FROM halved
    )
    GROUP BY ALL
), fades AS (
    SELECT athlete_id, activity_id, interval_id, count(nullif(pulse, 0)) AS with_pulse,
        max(efficiency) FILTER (NOT is_second) AS early, max(efficiency) FILTER (is_second) AS late
    FROM halves
    GROUP BY ALL
), means AS (
    SELECT athlete_id, activity_id, interval_id, status, ftp,
        arg_min(ts, seq) FILTER (ts IS NOT NULL) AS start_time, count(*) AS duration,
        round_even(avg(cadence) * 1000, 0) / 1000 AS cadence,
        round_even(if(bool_or(has_hr), avg(filled_hr), min(filled_hr)) * 1000, 0) / 1000 AS avg_hr,
        round_even(avg(power) * 1000, 0) / 1000 AS avg_power,
        round_even(
            if(count(*) < 30, avg(power), pow(avg(pow(rolling, 4)), 0.25)) * 1000, 0
        ) / 1000 AS np_power
    FROM halved
    GROUP BY ALL
), blocks AS (
    SELECT *, avg_power / ftp AS intensity,
        lead(duration, 1, 0) OVER (PARTITION BY athlete_id, activity_id ORDER BY interval_id)
            AS rest,
        CASE WHEN duration < 60 OR with_pulse < 2 OR early = 0 THEN 0
            ELSE round_even(100 * (early - late) / early * 1000, 0) / 1000 END AS decoupling
    FROM means
    JOIN fades USING (athlete_id, activity_id, interval_id)
)
SELECT athlete_id, activity_id, interval_id, status, start_time, duration, rest, cadence, avg_hr,
    avg_power, np_power, decoupling, np_power / nullif(avg_hr, 0) AS ef,
    coalesce(r.interval_label, 'Z1/Coast (Unclassified)') AS interval_label
FROM blocks
LEFT JOIN label_ranges r ON intensity BETWEEN intensity_min AND intensity_max
    AND (r.priority IS NULL OR (duration BETWEEN duration_min AND duration_max
        AND rest BETWEEN rest_min AND rest_max AND cadence BETWEEN cadence_min AND cadence_max))
QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id, interval_id ORDER BY turn) = 1
