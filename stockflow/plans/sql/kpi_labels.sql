-- Overview card texts: inventory, last and current year revenue, growth.
WITH y AS (SELECT year(max(date)) AS y FROM stock_obs),
t AS (
  SELECT coalesce(sum(inventory_level), 0)::DOUBLE AS inv,
         coalesce(sum(units_sold * price) FILTER (WHERE year(date) = y - 1), 0)::DOUBLE AS prev,
         coalesce(sum(units_sold * price) FILTER (WHERE year(date) = y), 0)::DOUBLE AS cur
  FROM stock_obs, y)
SELECT format('{:,.0f}', inv) AS inventory_label, '$' || format('{:,.0f}', prev) AS prev_revenue_label,
       '$' || format('{:,.0f}', cur) AS current_revenue_label,
       format('{:+.1f}', CASE WHEN prev > 0 THEN (cur - prev) / prev * 100 ELSE 0.0 END) || '%' AS growth_label
FROM t
