-- Rows of the 31-day window ending on the latest date.
SELECT * FROM stock_obs
WHERE date BETWEEN (SELECT max(date) FROM stock_obs) - 30 AND (SELECT max(date) FROM stock_obs)
