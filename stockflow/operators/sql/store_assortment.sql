-- Distinct (store, product) pairs.
SELECT DISTINCT store_id, product_id FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL
