-- Overview counts, year-on-year revenue (year of the latest date) and data coverage in one row.
WITH y AS (SELECT year(max(date)) AS y FROM stock_obs),
t AS (
  SELECT (count(DISTINCT store_id) + max(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS total_stores,
         (count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS total_skus,
         (count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END))::BIGINT AS total_categories,
         coalesce(sum(inventory_level), 0)::BIGINT AS total_inventory,
         count(*) FILTER (WHERE inventory_level < 100)::BIGINT AS low_stock_items,
         count(*) FILTER (WHERE inventory_level = 0)::BIGINT AS out_of_stock_items,
         coalesce(sum(units_sold * price) FILTER (WHERE year(date) = y - 1), 0)::DOUBLE AS prev_year_revenue,
         coalesce(sum(units_sold * price) FILTER (WHERE year(date) = y), 0)::DOUBLE AS current_year_revenue,
         max(date) AS latest_date, count(*)::BIGINT AS row_count, CAST(max(date) - min(date) AS INTEGER) AS span_days
  FROM stock_obs, y)
SELECT total_stores, total_skus, total_categories, total_inventory, low_stock_items, out_of_stock_items,
       prev_year_revenue, current_year_revenue,
       CASE WHEN prev_year_revenue > 0 THEN (current_year_revenue - prev_year_revenue) / prev_year_revenue * 100 ELSE 0.0 END AS growth_pct,
       latest_date, row_count, span_days
FROM t
