-- Each activity's upload with the greatest id, with its UTC date.
SELECT *, CAST(timezone('UTC', start_time) AS DATE) AS date
FROM activities_raw
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY athlete_id, activity_id)
