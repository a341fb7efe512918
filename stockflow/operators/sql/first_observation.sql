-- First row in file order per store and product, null keys included.
SELECT * FROM stock_obs
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY row_id) = 1
