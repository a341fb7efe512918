-- Revenue per yearly period and category over the default range.
SELECT CAST(year(date) AS INTEGER) AS year, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
  FROM stock_obs WHERE category IS NOT NULL AND year(date) IN (
    SELECT DISTINCT year(date) AS p FROM stock_obs WHERE date IS NOT NULL ORDER BY p DESC LIMIT 3)
  GROUP BY ALL
