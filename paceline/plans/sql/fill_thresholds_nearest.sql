-- uses: threshold_candidates
SELECT athlete_id, activity_id, measure,
    CASE origin WHEN 'own' THEN own WHEN 'earlier' THEN earlier WHEN 'later' THEN later
        END AS filled_value,
    origin,
    CASE origin WHEN 'own' THEN start_time WHEN 'earlier' THEN earlier_at WHEN 'later' THEN later_at
        END AS recorded_at
FROM (
    SELECT *,
        CASE WHEN own IS NOT NULL THEN 'own'
            WHEN earlier IS NOT NULL THEN 'earlier'
            WHEN later IS NOT NULL AND measure <> 'threshold_power' THEN 'later'
            ELSE 'none' END AS origin
    FROM threshold_candidates
)
