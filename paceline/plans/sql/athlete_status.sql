-- uses: training_calendar, daily_targets
WITH latest AS (
    SELECT athlete_id, max(max(date)) OVER () AS as_of, max(date) AS last_loaded,
        arg_max(ctl_today, date) AS ctl, arg_max(atl_today, date) AS atl,
        max(ctl_today) AS peak_fitness
    FROM training_calendar
    GROUP BY athlete_id
)
SELECT athlete_id, as_of, last_loaded,
    ctl * pow(pow(2, -1 / 42), as_of - last_loaded) AS fitness,
    atl * pow(pow(2, -1 / 7), as_of - last_loaded) AS fatigue,
    fitness - fatigue AS form, peak_fitness,
    (SELECT arg_max(target_race_ef, date) FROM daily_targets t
        WHERE t.athlete_id = latest.athlete_id AND date <= as_of AND target_race_ef IS NOT NULL
    ) AS latest_race_ef,
    (SELECT arg_max(target_decoupling, date) FROM daily_targets t
        WHERE t.athlete_id = latest.athlete_id AND date <= as_of AND target_decoupling IS NOT NULL
    ) AS latest_decoupling
FROM latest
