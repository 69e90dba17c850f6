-- The samples of power rides, with their position, smoothed power and work flag.
-- uses: routed_samples
SELECT *, coalesce(smooth_power >= 0.7999999999999e0 * ftp, false)::INTEGER AS is_work
FROM (
    SELECT *, avg(power) OVER near AS smooth_power, sum(power) OVER near AS near_power,
        count(power) OVER near AS near_count, row_number() OVER near AS place
    FROM routed_samples
    WHERE route = 'power' AND usable
    WINDOW near AS (
        PARTITION BY athlete_id, activity_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    )
)
