-- Every column of every training day as a row, with null for values that are not finite.
SELECT athlete_id, date, feature, CASE WHEN isfinite(value) THEN value END AS value
FROM (SELECT athlete_id, date, COLUMNS(* EXCLUDE (athlete_id, date))::DOUBLE FROM training_days)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (athlete_id, date))))
