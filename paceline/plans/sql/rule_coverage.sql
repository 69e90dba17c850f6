-- uses: labelled_blocks
WITH contests AS (
    SELECT r.priority, r.interval_label, b.priority AS winner, b.interval_label AS winning_label,
        count(b.priority) AS blocks, sum(duration) AS seconds
    FROM interval_rules r
    LEFT JOIN labelled_blocks b ON intensity BETWEEN intensity_min AND intensity_max
        AND duration BETWEEN duration_min AND duration_max
        AND rest BETWEEN rest_min AND rest_max AND cadence BETWEEN cadence_min AND cadence_max
    GROUP BY ALL
)
SELECT priority, interval_label, sum(blocks)::BIGINT AS matched,
    coalesce(sum(blocks) FILTER (winner = priority), 0)::BIGINT AS won,
    coalesce(sum(seconds) FILTER (winner = priority), 0)::BIGINT AS won_seconds,
    first(winning_label ORDER BY blocks DESC, winner) FILTER (winner <> priority) AS lost_to
FROM contests
GROUP BY ALL
