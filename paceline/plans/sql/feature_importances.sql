WITH splits AS (
    SELECT p.tree_no, p.feature,
        p.cover * p.impurity - l.cover * l.impurity - r.cover * r.impurity AS gain,
        sum(gain) OVER (PARTITION BY p.tree_no) AS tree_gain
    FROM forest_nodes p
    JOIN forest_nodes l ON l.tree_no = p.tree_no AND l.slot = 2 * p.slot
    JOIN forest_nodes r ON r.tree_no = p.tree_no AND r.slot = 2 * p.slot + 1
    WHERE p.feature IS NOT NULL
    QUALIFY tree_gain > 0
)
SELECT feature, sum(gain / tree_gain) / (SELECT count(DISTINCT tree_no) FROM splits) AS importance,
    count(*) AS split_count,
    row_number() OVER (ORDER BY sum(gain / tree_gain) DESC, feature)::INTEGER AS importance_rank
FROM splits
GROUP BY feature
