-- Revenue per weekly period and category over the default range.
SELECT CAST(date_trunc('week', date) AS DATE) + 6 AS week_ending, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
  FROM stock_obs WHERE category IS NOT NULL AND CAST(date_trunc('week', date) AS DATE) IN (
    SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS p FROM stock_obs WHERE date IS NOT NULL ORDER BY p DESC LIMIT 4)
  GROUP BY ALL
