-- uses: ride_efforts
SELECT athlete_id, seconds, mean_power AS best_power, activity_id, first_seq
FROM ride_efforts
QUALIFY row_number() OVER (
    PARTITION BY athlete_id, seconds ORDER BY mean_power DESC, activity_id, first_seq
) = 1
