-- uses: cross_load_features, label_ewma_features, daily_targets
WITH wide AS (
    FROM (
        SELECT * REPLACE (
            rtrim(regexp_replace(lower(interval_label), '[^a-z0-9]+', '_', 'g'), '_')
                AS interval_label
        )
        FROM label_ewma_features
    )
    PIVOT (
        max(seconds::DOUBLE) AS of_label, max(ewma_7d) AS "7d_ewma_of_label",
        max(ewma_28d) AS "28d_ewma_of_label", max(ewma_42d) AS "42d_ewma_of_label"
        FOR interval_label IN (
            'tabata_micro', 'vo2_micro_intervals', 'strength_low_cadence', 'long_climbs',
            'sprint_interval', 'anaerobic_capacity', 'vo2_max_short', 'vo2_max_long', 'threshold',
            'sweet_spot', 'tempo', 'z2_decoupling_block', 'z2_endurance', 'anaerobic_surge',
            'vo2_surge', 'threshold_surge', 'sweet_spot_surge', 'tempo_surge',
            'anaerobic_unclassified', 'vo2_max_unclassified', 'threshold_ss_unclassified',
            'tempo_unclassified', 'z2_unclassified', 'z1_coast_unclassified'
        )
    )
)
SELECT c.*, coalesce(COLUMNS('(.*)_of_label'), 0) AS "\1", target_decoupling, target_race_ef
FROM cross_load_features c
LEFT JOIN wide USING (athlete_id, date)
LEFT JOIN daily_targets USING (athlete_id, date)
