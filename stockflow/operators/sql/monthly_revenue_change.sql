-- Change from the previous row of each category, over the monthly revenue by category.
WITH r AS (SELECT strftime(date, '%Y-%m') AS month, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
  FROM stock_obs WHERE category IS NOT NULL AND strftime(date, '%Y-%m') IN (
    SELECT DISTINCT strftime(date, '%Y-%m') AS p FROM stock_obs WHERE date IS NOT NULL ORDER BY p DESC LIMIT 12)
  GROUP BY ALL),
c AS (SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY month) AS previous_revenue FROM r)
SELECT month, category, revenue, previous_revenue, revenue - previous_revenue AS revenue_diff,
       (revenue - previous_revenue) / nullif(previous_revenue, 0) * 100 AS pct_change
FROM c WHERE previous_revenue IS NOT NULL
