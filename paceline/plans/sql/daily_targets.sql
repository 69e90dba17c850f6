-- uses: labelled_blocks
SELECT athlete_id, date, count(*) FILTER (is_base) AS base_blocks,
    count(*) FILTER (NOT is_base) AS race_blocks,
    avg(decoupling) FILTER (is_base) AS target_decoupling,
    avg(ef) FILTER (NOT is_base) AS target_race_ef
FROM (SELECT *, interval_label = 'Z2_Decoupling_Block' AS is_base FROM labelled_blocks)
WHERE date IS NOT NULL AND (is_base OR interval_label IN ('Threshold', 'Tempo', 'Sweet_Spot'))
GROUP BY ALL
