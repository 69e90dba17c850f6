-- uses: labelled_blocks
SELECT athlete_id, date,
    coalesce(seconds['Tabata_Micro'], 0) AS tabata_micro,
    coalesce(seconds['VO2_Micro_Intervals'], 0) AS vo2_micro_intervals,
    coalesce(seconds['Strength_Low_Cadence'], 0) AS strength_low_cadence,
    coalesce(seconds['Long_climbs'], 0) AS long_climbs,
    coalesce(seconds['Sprint_Interval'], 0) AS sprint_interval,
    coalesce(seconds['Anaerobic_Capacity'], 0) AS anaerobic_capacity,
    coalesce(seconds['VO2_Max_Short'], 0) AS vo2_max_short,
    coalesce(seconds['VO2_Max_Long'], 0) AS vo2_max_long,
    coalesce(seconds['Threshold'], 0) AS threshold,
    coalesce(seconds['Sweet_Spot'], 0) AS sweet_spot,
    coalesce(seconds['Tempo'], 0) AS tempo,
    coalesce(seconds['Z2_Decoupling_Block'], 0) AS z2_decoupling_block,
    coalesce(seconds['Z2_Endurance'], 0) AS z2_endurance,
    coalesce(seconds['Anaerobic_Surge'], 0) AS anaerobic_surge,
    coalesce(seconds['VO2_Surge'], 0) AS vo2_surge,
    coalesce(seconds['Threshold_Surge'], 0) AS threshold_surge,
    coalesce(seconds['Sweet_Spot_Surge'], 0) AS sweet_spot_surge,
    coalesce(seconds['Tempo_Surge'], 0) AS tempo_surge,
    coalesce(seconds['Anaerobic (Unclassified)'], 0) AS anaerobic_unclassified,
    coalesce(seconds['VO2 Max (Unclassified)'], 0) AS vo2_max_unclassified,
    coalesce(seconds['Threshold/SS (Unclassified)'], 0) AS threshold_ss_unclassified,
    coalesce(seconds['Tempo (Unclassified)'], 0) AS tempo_unclassified,
    coalesce(seconds['Z2 (Unclassified)'], 0) AS z2_unclassified,
    coalesce(seconds['Z1/Coast (Unclassified)'], 0) AS z1_coast_unclassified
FROM (
    SELECT athlete_id, date, map_from_entries(list((interval_label, total))) AS seconds
    FROM (
        SELECT athlete_id, date, interval_label, sum(duration)::BIGINT AS total
        FROM labelled_blocks
        WHERE date IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
