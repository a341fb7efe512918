-- Rows of the 4 latest weeks (Monday to Sunday) that hold data.
WITH w AS (
  SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS w FROM stock_obs WHERE date IS NOT NULL
  ORDER BY w DESC LIMIT 4)
SELECT * FROM stock_obs WHERE CAST(date_trunc('week', date) AS DATE) IN (SELECT w FROM w)
