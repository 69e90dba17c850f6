-- uses: forest_predictions
WITH measures AS (
    SELECT athlete_id, count(*) AS n_rows, avg(abs(actual - predicted)) AS mae,
        CASE WHEN min(actual) < max(actual)
            THEN 1 - sum(pow(actual - predicted, 2)) / regr_sxx(actual, actual) END AS r2,
        least(min(actual), min(predicted)) AS lowest,
        greatest(max(actual), max(predicted)) AS highest
    FROM forest_predictions
    WHERE actual IS NOT NULL
    GROUP BY ROLLUP (athlete_id)
)
SELECT *, (SELECT mae FROM measures WHERE athlete_id IS NULL) AS pooled_mae,
    (SELECT r2 FROM measures WHERE athlete_id IS NULL) AS pooled_r2
FROM measures
WHERE athlete_id IS NOT NULL
