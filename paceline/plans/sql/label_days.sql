-- Seconds per athlete, label and day, with the athlete's first and last day with a block.
-- uses: labelled_blocks
SELECT athlete_id, interval_label, date, sum(duration)::BIGINT AS seconds,
    min(date) OVER (PARTITION BY athlete_id) AS first_day,
    max(date) OVER (PARTITION BY athlete_id) AS last_day
FROM labelled_blocks
WHERE date IS NOT NULL
GROUP BY athlete_id, interval_label, date
