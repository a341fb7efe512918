-- Change from the previous row of each category, over the daily revenue by category.
WITH r AS (SELECT date, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue FROM stock_obs
  WHERE category IS NOT NULL AND date BETWEEN (SELECT max(date) FROM stock_obs) - 30 AND (SELECT max(date) FROM stock_obs)
  GROUP BY ALL),
c AS (SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY date) AS previous_revenue FROM r)
SELECT date, category, revenue, previous_revenue, revenue - previous_revenue AS revenue_diff,
       (revenue - previous_revenue) / nullif(previous_revenue, 0) * 100 AS pct_change
FROM c WHERE previous_revenue IS NOT NULL
