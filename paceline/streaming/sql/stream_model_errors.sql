-- uses: forest_predictions
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS day_count,
    avg(predicted) AS mean_predicted, count(actual) AS target_count,
    avg(abs(predicted - actual)) AS mae, avg(predicted - actual) AS bias
FROM forest_predictions
GROUP BY ALL
