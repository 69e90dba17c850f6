-- Each sample once.
SELECT DISTINCT athlete_id, activity_id, seq, ts, power, heart_rate, cadence, has_hr FROM samples
