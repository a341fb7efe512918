-- The three highest-revenue products per category.
WITH p AS (
  SELECT product_id, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
  FROM stock_obs WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM p)
SELECT category, rank, product_id, revenue FROM r WHERE rank <= 3
