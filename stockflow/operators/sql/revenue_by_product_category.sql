-- Revenue per (product_id, category) over all dates.
SELECT product_id, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
FROM stock_obs WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
