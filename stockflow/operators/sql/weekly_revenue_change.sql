-- Change from the previous row of each category, over the weekly revenue by category.
WITH r AS (SELECT CAST(date_trunc('week', date) AS DATE) + 6 AS week_ending, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
  FROM stock_obs WHERE category IS NOT NULL AND CAST(date_trunc('week', date) AS DATE) IN (
    SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS p FROM stock_obs WHERE date IS NOT NULL ORDER BY p DESC LIMIT 4)
  GROUP BY ALL),
c AS (SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY week_ending) AS previous_revenue FROM r)
SELECT week_ending, category, revenue, previous_revenue, revenue - previous_revenue AS revenue_diff,
       (revenue - previous_revenue) / nullif(previous_revenue, 0) * 100 AS pct_change
FROM c WHERE previous_revenue IS NOT NULL
