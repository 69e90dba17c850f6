-- uses: rank_correlations
SELECT * EXCLUDE (target)
FROM rank_correlations
WHERE athlete_id IS NOT NULL AND target = 'target_race_ef'
