-- Current uploads with their resolved type and category.
-- uses: current_uploads
SELECT named.*, coalesce(activity_cat, 'other') AS activity_cat, outdoor, indoor
FROM (
    SELECT *,
        CASE WHEN manufacturer IN ('zwift', 'trainer_road') THEN 'Bike Indoor'
            ELSE coalesce(unknown_110, 'unknown') END AS activity_type
    FROM current_uploads
) named
LEFT JOIN activity_types USING (activity_type)
