-- The first day has no yesterday, so these averages start from 0.
-- uses: training_calendar
WITH RECURSIVE smoothed AS (
    SELECT athlete_id, min(date) AS date, 0e0 AS cross_7d_ewma, 0e0 AS cross_28d_ewma,
        0e0 AS cross_42d_ewma
    FROM training_calendar
    GROUP BY athlete_id
    UNION ALL
    SELECT athlete_id, date + 1,
        cross_load_yesterday + pow(2, -1 / 7) * (cross_7d_ewma - cross_load_yesterday),
        cross_load_yesterday + pow(2, -1 / 28) * (cross_28d_ewma - cross_load_yesterday),
        cross_load_yesterday + pow(2, -1 / 42) * (cross_42d_ewma - cross_load_yesterday)
    FROM smoothed
    JOIN training_calendar USING (athlete_id, date)
)
SELECT athlete_id, date, cross_load_yesterday, avg_temperature, start_hour, ctl, atl, form,
    cross_7d_ewma, cross_28d_ewma, cross_42d_ewma
FROM training_calendar
JOIN smoothed USING (athlete_id, date)
