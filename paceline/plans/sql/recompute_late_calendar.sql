WITH RECURSIVE marked AS (
    SELECT *, epoch(uploaded_at) > max(epoch(uploaded_at)) OVER () - 30 * 86400 AS is_late
    FROM activities_raw
), editions AS (
    SELECT *
    FROM (SELECT *, unnest(['old', 'new']) AS edition FROM marked)
    WHERE athlete_id IN (SELECT athlete_id FROM marked WHERE is_late)
        AND (edition = 'new' OR NOT is_late)
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY edition, athlete_id, activity_id)
), loads AS MATERIALIZED (
    SELECT edition, athlete_id, CAST(timezone('UTC', start_time) AS DATE) AS date,
        sum(stored_load) AS total
    FROM editions
    WHERE start_time IS NOT NULL AND stored_load > 0
    GROUP BY ALL
), smoothed AS (
    SELECT edition, athlete_id, min(date) AS date, max(date) AS last_day,
        arg_min(total, date) AS etrimp, arg_min(total, date) AS ctl, arg_min(total, date) AS atl
    FROM loads
    GROUP BY edition, athlete_id
    UNION ALL
    SELECT s.edition, s.athlete_id, s.date + 1, last_day, coalesce(total, 0),
        pow(2, -1 / 42) * ctl + (1 - pow(2, -1 / 42)) * coalesce(total, 0),
        pow(2, -1 / 7) * atl + (1 - pow(2, -1 / 7)) * coalesce(total, 0)
    FROM smoothed s
    LEFT JOIN loads l ON l.edition = s.edition AND l.athlete_id = s.athlete_id
        AND l.date = s.date + 1
    WHERE s.date < last_day
)
SELECT athlete_id, date, n.etrimp, n.ctl AS ctl_today, n.atl AS atl_today,
    o.etrimp AS old_etrimp, o.ctl AS old_ctl_today, o.atl AS old_atl_today
FROM (FROM smoothed WHERE edition = 'new') n
FULL JOIN (FROM smoothed WHERE edition = 'old') o USING (athlete_id, date)
