SELECT athlete_id, activity_id, count(*) AS sample_count, min(seq) AS first_seq,
    max(seq) AS last_seq, min(ts) AS first_ts, max(ts) AS last_ts, sum(power) AS power_sum,
    coalesce(sum(len(extras)), 0)::BIGINT AS extras_count
FROM (SELECT DISTINCT * FROM samples)
GROUP BY ALL
