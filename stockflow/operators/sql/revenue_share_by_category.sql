-- Revenue per category and its percentage of the total.
WITH c AS (
  SELECT category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
  FROM stock_obs WHERE category IS NOT NULL GROUP BY ALL)
SELECT category, revenue, revenue / nullif(sum(revenue) OVER (), 0) * 100 AS share_pct FROM c
