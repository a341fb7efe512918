-- Change from the previous row of each category, over the yearly revenue by category.
WITH r AS (SELECT CAST(year(date) AS INTEGER) AS year, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
  FROM stock_obs WHERE category IS NOT NULL AND year(date) IN (
    SELECT DISTINCT year(date) AS p FROM stock_obs WHERE date IS NOT NULL ORDER BY p DESC LIMIT 3)
  GROUP BY ALL),
c AS (SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY year) AS previous_revenue FROM r)
SELECT year, category, revenue, previous_revenue, revenue - previous_revenue AS revenue_diff,
       (revenue - previous_revenue) / nullif(previous_revenue, 0) * 100 AS pct_change
FROM c WHERE previous_revenue IS NOT NULL
