-- For the hub store, each (product, category)'s first row with its stock status.
SELECT product_id, category, inventory_level, units_sold, price,
       CASE WHEN inventory_level >= 100 THEN 'Good' WHEN inventory_level > 0 THEN 'Low Stock' ELSE 'Out of Stock' END AS status
FROM stock_obs WHERE store_id = 'S0001'
QUALIFY row_number() OVER (PARTITION BY product_id, category ORDER BY row_id) = 1
