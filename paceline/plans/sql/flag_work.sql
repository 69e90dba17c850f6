-- uses: ride_samples
SELECT athlete_id, activity_id, seq, smooth_power, is_work FROM ride_samples
