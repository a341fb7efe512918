-- For the hub store, the 20 (product, category) first rows with the highest level.
WITH f AS (
  SELECT row_id, product_id, category, inventory_level FROM stock_obs WHERE store_id = 'S0001'
  QUALIFY row_number() OVER (PARTITION BY product_id, category ORDER BY row_id) = 1)
SELECT CAST(row_number() OVER (ORDER BY inventory_level DESC, row_id) AS INTEGER) AS rank,
       product_id, category, inventory_level
FROM f WHERE inventory_level IS NOT NULL
ORDER BY rank LIMIT 20
