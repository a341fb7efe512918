-- Sorted distinct product ids.
SELECT DISTINCT product_id FROM stock_obs WHERE product_id IS NOT NULL ORDER BY product_id
