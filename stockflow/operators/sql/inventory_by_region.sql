-- Stock per region over the first row of each (store, product, region).
WITH f AS (
  SELECT region, inventory_level FROM stock_obs
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id, region ORDER BY row_id) = 1)
SELECT region, coalesce(sum(inventory_level), 0)::BIGINT AS total_inventory
FROM f WHERE region IS NOT NULL GROUP BY region
