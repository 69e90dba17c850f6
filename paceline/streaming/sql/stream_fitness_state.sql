-- uses: training_calendar
SELECT athlete_id, first_date, date AS last_date, activity_count, ctl_today, atl_today, form_today
FROM (
    SELECT athlete_id, min(date) AS first_date, max(date) AS date,
        sum(activity_count)::BIGINT AS activity_count
    FROM daily_load
    GROUP BY athlete_id
)
JOIN training_calendar USING (athlete_id, date)
