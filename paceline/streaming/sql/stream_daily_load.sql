-- uses: daily_load
SELECT * FROM daily_load
