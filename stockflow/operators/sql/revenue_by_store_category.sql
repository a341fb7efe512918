-- Revenue per (store_id, category) over all dates.
SELECT store_id, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
FROM stock_obs WHERE store_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
