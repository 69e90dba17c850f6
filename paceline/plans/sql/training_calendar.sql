-- uses: daily_load
WITH RECURSIVE smoothed AS (
    SELECT athlete_id, min(date) AS date, max(date) AS last_day,
        arg_min(etrimp, date) AS ctl_today, arg_min(etrimp, date) AS atl_today
    FROM daily_load
    GROUP BY athlete_id
    UNION ALL
    SELECT s.athlete_id, s.date + 1, last_day,
        pow(2, -1 / 42) * ctl_today + (1 - pow(2, -1 / 42)) * coalesce(etrimp, 0),
        pow(2, -1 / 7) * atl_today + (1 - pow(2, -1 / 7)) * coalesce(etrimp, 0)
    FROM smoothed s
    LEFT JOIN daily_load d ON d.athlete_id = s.athlete_id AND d.date = s.date + 1
    WHERE s.date < last_day
), other_sports AS (
    SELECT athlete_id, date, sum(stored_load) AS other_load
    FROM typed_uploads
    WHERE activity_cat = 'other'
    GROUP BY ALL
)
SELECT athlete_id, date, coalesce(etrimp, 0) AS etrimp,
    last_value(avg_temperature IGNORE NULLS) OVER days AS avg_temperature,
    last_value(start_hour IGNORE NULLS) OVER days AS start_hour,
    coalesce(lag(other_load) OVER days, 0) AS cross_load_yesterday,
    ctl_today, atl_today, ctl_today - atl_today AS form_today,
    lag(ctl_today, 1, 0) OVER days AS ctl, lag(atl_today, 1, 0) OVER days AS atl,
    lag(ctl_today - atl_today, 1, 0) OVER days AS form
FROM smoothed
LEFT JOIN daily_load USING (athlete_id, date)
LEFT JOIN other_sports USING (athlete_id, date)
WINDOW days AS (PARTITION BY athlete_id ORDER BY date)
