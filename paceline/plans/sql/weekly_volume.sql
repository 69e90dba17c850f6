-- uses: clean_activities
WITH weeks AS (
    SELECT c.athlete_id, date_trunc('week', date)::DATE AS week_start, activity_cat,
        count(*) AS activity_count, count(DISTINCT date) AS active_days,
        coalesce(sum(distance_km), 0) AS distance_km,
        coalesce(sum(c.total_ascent), 0)::BIGINT AS total_ascent,
        coalesce(sum(stored_load), 0) AS total_load
    FROM clean_activities c
    JOIN activities_raw USING (upload_id)
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, w.total_load - coalesce(p.total_load, 0) AS load_change
FROM weeks w
LEFT JOIN weeks p ON p.athlete_id = w.athlete_id AND p.activity_cat = w.activity_cat
    AND p.week_start = w.week_start - 7
