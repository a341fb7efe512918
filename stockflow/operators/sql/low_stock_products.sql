-- For the hub store, products that were ever under the reorder point.
SELECT product_id, category, inventory_level FROM stock_obs
WHERE store_id = 'S0001' AND inventory_level < 100
QUALIFY row_number() OVER (PARTITION BY product_id, category ORDER BY row_id) = 1
