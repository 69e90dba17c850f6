-- uses: block_samples
SELECT athlete_id, activity_id, interval_id, status, count(*) AS duration, min(seq) AS first_seq,
    max(seq) AS last_seq, count(*) FILTER (status <> is_work) AS bridged,
    lead(count(*), 1, 0) OVER (PARTITION BY athlete_id, activity_id ORDER BY interval_id) AS rest
FROM block_samples
GROUP BY athlete_id, activity_id, interval_id, status
