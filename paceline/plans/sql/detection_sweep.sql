-- uses: ride_samples
WITH flags AS (
    SELECT athlete_id, activity_id, place, work_percent,
        coalesce(100 * near_power >= work_percent * ftp * near_count, false) AS is_hard
    FROM (SELECT *, unnest([70, 80, 90]) AS work_percent FROM ride_samples)
), runs AS (
    SELECT athlete_id, activity_id, work_percent, is_hard, min(place) AS place, count(*) AS size
    FROM (
        SELECT *, place - row_number() OVER (
            PARTITION BY athlete_id, activity_id, work_percent, is_hard ORDER BY place
        ) AS run
        FROM flags
    )
    GROUP BY athlete_id, activity_id, work_percent, is_hard, run
), bridged AS (
    SELECT *, is_hard OR size <= max_gap AS is_work
    FROM (SELECT *, unnest([5, 15, 30]) AS max_gap FROM runs)
), blocks AS (
    SELECT athlete_id, activity_id, work_percent, max_gap, is_work, block, sum(size) AS duration
    FROM (
        SELECT *, place + size - sum(size) OVER (
            PARTITION BY athlete_id, activity_id, work_percent, max_gap, is_work ORDER BY place
        ) AS block
        FROM bridged
    )
    GROUP BY ALL
)
SELECT athlete_id, work_percent, max_gap, count(*) FILTER (is_work) AS work_blocks,
    count(*) FILTER (NOT is_work) AS rest_blocks,
    coalesce(sum(duration) FILTER (is_work), 0)::BIGINT AS work_seconds,
    coalesce(max(duration) FILTER (is_work), 0)::BIGINT AS longest_work
FROM blocks
GROUP BY ALL
