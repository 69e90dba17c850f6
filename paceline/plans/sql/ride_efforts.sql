-- The mean power of every stretch of 5 seconds to an hour, by the sample that it starts with.
-- uses: ride_samples
WITH totals AS (
    SELECT athlete_id, activity_id, ftp, seq, place, coalesce(power, 0) AS watts,
        sum(coalesce(power, 0)) OVER (PARTITION BY athlete_id, activity_id ORDER BY seq) AS joules
    FROM ride_samples
)
SELECT a.athlete_id, a.activity_id, a.ftp, a.seconds, a.seq AS first_seq,
    (z.joules - a.joules + a.watts) / a.seconds AS mean_power
FROM (SELECT *, unnest([5, 30, 60, 300, 1200, 3600]) AS seconds FROM totals) a
JOIN totals z ON z.athlete_id = a.athlete_id AND z.activity_id = a.activity_id
    AND z.place = a.place + a.seconds - 1
