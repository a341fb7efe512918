-- Sorted distinct store ids.
SELECT DISTINCT store_id FROM stock_obs WHERE store_id IS NOT NULL ORDER BY store_id
