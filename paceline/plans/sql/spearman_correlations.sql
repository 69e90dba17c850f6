-- uses: rank_correlations
SELECT * EXCLUDE (athlete_id) FROM rank_correlations WHERE athlete_id IS NULL
