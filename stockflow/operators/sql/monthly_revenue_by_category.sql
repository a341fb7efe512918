-- Revenue per monthly period and category over the default range.
SELECT strftime(date, '%Y-%m') AS month, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
  FROM stock_obs WHERE category IS NOT NULL AND strftime(date, '%Y-%m') IN (
    SELECT DISTINCT strftime(date, '%Y-%m') AS p FROM stock_obs WHERE date IS NOT NULL ORDER BY p DESC LIMIT 12)
  GROUP BY ALL
