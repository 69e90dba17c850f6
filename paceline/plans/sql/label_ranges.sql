-- The rules and the fallback bands; the match with the smallest `turn` gives a block its label.
SELECT *, [0, priority] AS turn FROM interval_rules
UNION ALL BY NAME
FROM (VALUES
    ([1, 1], 'VO2 Max (Unclassified)', 1.06e0, 1.20e0),
    ([1, 2], 'Anaerobic (Unclassified)', 1.20e0, 'infinity'::DOUBLE),
    ([1, 3], 'Threshold/SS (Unclassified)', 0.88e0, 1.05e0),
    ([1, 4], 'Tempo (Unclassified)', 0.76e0, 0.87e0),
    ([1, 5], 'Z2 (Unclassified)', 0.55e0, 0.75999e0)
) bands(turn, interval_label, intensity_min, intensity_max)
