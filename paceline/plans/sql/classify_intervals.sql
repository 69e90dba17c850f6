-- uses: labelled_blocks
SELECT athlete_id, activity_id, interval_id, intensity, ef, interval_label, priority
FROM labelled_blocks
