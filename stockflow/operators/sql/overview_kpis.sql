-- Counts over every row; a null counts as one more distinct value.
SELECT (count(DISTINCT store_id) + max(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS total_stores,
       (count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS total_skus,
       (count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END))::BIGINT AS total_categories,
       coalesce(sum(inventory_level), 0)::BIGINT AS total_inventory,
       count(*) FILTER (WHERE inventory_level < 100)::BIGINT AS low_stock_items,
       count(*) FILTER (WHERE inventory_level = 0)::BIGINT AS out_of_stock_items
FROM stock_obs
