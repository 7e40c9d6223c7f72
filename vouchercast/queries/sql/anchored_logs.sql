-- Log rows with a user, a readable date and a lag of 0 to 30, and their anchor date.
SELECT *, readable_date(activity_date) + lag_days AS anchor_date
FROM view_logs
WHERE userid IS NOT NULL AND lag_days BETWEEN 0 AND 30 AND readable_date(activity_date) IS NOT NULL
