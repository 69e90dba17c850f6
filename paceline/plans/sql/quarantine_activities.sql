-- uses: activity_outcomes
SELECT athlete_id, activity_id, outcome AS reason, sample_count, upload_id
FROM activity_outcomes
WHERE outcome IN ('no_summary', 'no_power') OR (outcome = 'no_samples' AND stored_load IS NULL)
