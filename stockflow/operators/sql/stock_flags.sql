-- Low and out-of-stock flags per row.
SELECT row_id, coalesce(inventory_level < 100, false) AS is_low, coalesce(inventory_level = 0, false) AS is_out
FROM stock_obs
