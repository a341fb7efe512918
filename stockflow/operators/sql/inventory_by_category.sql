-- Stock per category over the first row of each (store, product, category).
WITH f AS (
  SELECT category, inventory_level FROM stock_obs
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id, category ORDER BY row_id) = 1)
SELECT category, coalesce(sum(inventory_level), 0)::BIGINT AS total_inventory
FROM f WHERE category IS NOT NULL GROUP BY category
