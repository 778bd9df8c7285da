-- Left open: segment
SELECT * FROM buying_habits
