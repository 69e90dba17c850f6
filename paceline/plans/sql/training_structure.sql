-- uses: daily_targets
WITH mix AS (
    SELECT athlete_id, date_trunc('month', date)::DATE AS month_start, sum(duration) AS total,
        coalesce(sum(duration) FILTER (ends_with(interval_label, '_Surge')), 0) AS surge,
        coalesce(sum(duration) FILTER (starts_with(interval_label, 'Z2_')), 0) AS endurance,
        coalesce(sum(duration) FILTER (priority IS NULL), 0) AS unclassified
    FROM labelled_blocks
    WHERE date IS NOT NULL
    GROUP BY ALL
), efficiency AS (
    SELECT athlete_id, date_trunc('month', date)::DATE AS month_start, avg(target_race_ef) AS ef
    FROM daily_targets
    GROUP BY ALL
)
SELECT m.athlete_id, m.month_start,
    (total - surge - endurance - unclassified)::BIGINT AS structured_seconds,
    surge::BIGINT AS surge_seconds, endurance::BIGINT AS endurance_seconds,
    unclassified::BIGINT AS unclassified_seconds,
    surge / nullif(total - endurance - unclassified, 0) AS surge_share,
    e.ef AS race_ef, n.ef AS next_race_ef
FROM mix m
LEFT JOIN efficiency e ON e.athlete_id = m.athlete_id AND e.month_start = m.month_start
LEFT JOIN efficiency n
    ON n.athlete_id = m.athlete_id AND n.month_start = m.month_start + INTERVAL 1 MONTH
