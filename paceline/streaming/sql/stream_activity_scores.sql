-- uses: routed_samples
SELECT athlete_id, activity_id, count(*) AS sample_count, sum(s.points)::BIGINT AS points,
    round(sum(s.points) / 60, 2) AS etrimp
FROM routed_samples s
GROUP BY ALL
