-- uses: clean_activities
SELECT athlete_id, activity_id,
    CASE WHEN activity_cat = 'cycling' AND avg_power > 0 THEN 'power'
        ELSE 'heart_rate' END AS route,
    coalesce(nullif(threshold_power, 0), 250) AS ftp,
    coalesce(nullif(c.thhr, 0), 170) AS thhr,
    nullif(threshold_power, 0) IS NULL AS default_ftp,
    nullif(c.thhr, 0) IS NULL AS default_thhr
FROM clean_activities c
