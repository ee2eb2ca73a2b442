-- needs: daily_activity
SELECT * FROM daily_activity
