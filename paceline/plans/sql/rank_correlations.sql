-- Spearman's r per target and feature: pooled where athlete_id is null, else for that athlete.
-- The p-value comes from the finite series for Student's t with whole degrees of freedom.
-- uses: target_features
WITH ranked AS (
    SELECT target, scope, feature, value,
        (rank() OVER by_value + count(*) OVER by_value - count(*) OVER series - 1)::DOUBLE AS x,
        (rank() OVER by_label + count(*) OVER by_label - count(*) OVER series - 1)::DOUBLE AS y
    FROM (SELECT *, unnest([NULL, athlete_id]) AS scope FROM target_features)
    WINDOW series AS (PARTITION BY target, scope, feature),
        by_value AS (series ORDER BY value), by_label AS (series ORDER BY label)
), correlated AS (
    SELECT target, scope AS athlete_id, feature, count(*) AS n,
        CASE WHEN count(*) >= 3 AND count(value) = count(*)
            THEN sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0) END AS r
    FROM ranked
    GROUP BY ALL
), terms AS (
    SELECT *, (k < n - 2)::INTEGER * pow(1 - r * r, k / 2) * product(if(k < 2, 1, (k - 1) / k))
        OVER (PARTITION BY target, athlete_id, feature ORDER BY k) AS term
    FROM (SELECT *, unnest(range(n % 2, n + 1, 2)) AS k FROM correlated)
)
SELECT target, athlete_id, feature, n, r AS spearman_r,
    1 - if(n % 2 = 0, abs(r) * sum(term), 2 / pi() * (asin(abs(r)) + abs(r) * sum(term)))
        AS p_value,
    CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**' WHEN p_value < 0.05 THEN '*'
        ELSE 'n.s.' END AS significance
FROM terms
GROUP BY target, athlete_id, feature, n, r
