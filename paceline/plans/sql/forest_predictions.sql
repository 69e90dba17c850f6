-- uses: day_values
WITH RECURSIVE walks AS (
    SELECT athlete_id, date, unnest((SELECT list(DISTINCT tree_no) FROM forest_nodes)) AS tree_no,
        1 AS slot
    FROM training_days
    UNION ALL
    SELECT athlete_id, date, tree_no, 2 * slot + if(value <= split_at, 0, 1)
    FROM walks
    JOIN forest_nodes USING (tree_no, slot)
    JOIN day_values USING (athlete_id, date, feature)
)
SELECT athlete_id, date, avg(prediction) AS predicted, stddev_pop(prediction) AS tree_spread,
    CASE WHEN isfinite(target_race_ef) THEN target_race_ef END AS actual
FROM walks
JOIN forest_nodes USING (tree_no, slot)
JOIN training_days USING (athlete_id, date)
WHERE feature IS NULL
GROUP BY ALL
