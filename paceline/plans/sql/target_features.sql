-- Each finite target beside each of its features on the same day.
-- uses: day_values
SELECT t.feature AS target, athlete_id, date, t.value AS label, f.feature, f.value
FROM day_values t
JOIN day_values f USING (athlete_id, date)
WHERE t.feature IN ('target_decoupling', 'target_race_ef') AND t.value IS NOT NULL
    AND (contains(f.feature, '_ewma') OR f.feature IN ('ctl', 'atl', 'avg_temperature')
        OR (f.feature = 'start_hour' AND t.feature = 'target_race_ef'))
