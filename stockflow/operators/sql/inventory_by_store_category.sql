-- Level of the first row of each (store, category).
SELECT store_id, category, inventory_level FROM stock_obs
WHERE store_id IS NOT NULL AND category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, category ORDER BY row_id) = 1
