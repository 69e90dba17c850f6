-- The samples of power rides, with the block that each falls in once short coasts are bridged.
-- uses: ride_samples
WITH runs AS (
    SELECT *,
        place - row_number() OVER (PARTITION BY athlete_id, activity_id, is_work ORDER BY seq)
            AS run
    FROM ride_samples
), bridged AS (
    SELECT *,
        CASE WHEN count(*) OVER (PARTITION BY athlete_id, activity_id, is_work, run) <= 15 THEN 1
            ELSE is_work END AS status
    FROM runs
), changes AS (
    SELECT *,
        status IS DISTINCT FROM lag(status) OVER (PARTITION BY athlete_id, activity_id ORDER BY seq)
            AS changed
    FROM bridged
)
SELECT *,
    count(*) FILTER (changed) OVER (PARTITION BY athlete_id, activity_id ORDER BY seq)
        AS interval_id
FROM changes
