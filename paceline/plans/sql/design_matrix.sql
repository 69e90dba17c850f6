-- uses: target_features
SELECT target, athlete_id, date, label, list(value ORDER BY feature) AS features,
    (count(*) - count(value))::INTEGER AS missing_count
FROM target_features
GROUP BY ALL
