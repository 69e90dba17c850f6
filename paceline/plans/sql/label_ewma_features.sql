-- uses: label_days
WITH RECURSIVE smoothed AS (
    SELECT athlete_id, first_day AS date, interval_label, first_day, last_day,
        coalesce(max(seconds) FILTER (label_days.date = first_day), 0) AS seconds,
        0e0 AS ewma_7d, 0e0 AS ewma_28d, 0e0 AS ewma_42d
    FROM label_days
    GROUP BY athlete_id, interval_label, first_day, last_day
    UNION ALL
    SELECT s.athlete_id, s.date + 1, s.interval_label, s.first_day, s.last_day,
        coalesce(d.seconds, 0),
        s.seconds + if(s.date = s.first_day, 0, pow(2, -1 / 7) * (ewma_7d - s.seconds)),
        s.seconds + if(s.date = s.first_day, 0, pow(2, -1 / 28) * (ewma_28d - s.seconds)),
        s.seconds + if(s.date = s.first_day, 0, pow(2, -1 / 42) * (ewma_42d - s.seconds))
    FROM smoothed s
    LEFT JOIN label_days d ON d.athlete_id = s.athlete_id AND d.interval_label = s.interval_label
        AND d.date = s.date + 1
    WHERE s.date < s.last_day
)
SELECT * EXCLUDE (first_day, last_day) FROM smoothed
