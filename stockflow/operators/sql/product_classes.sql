-- Products by share of revenue and by spread of monthly demand, every month counted for every product.
WITH r AS (SELECT product_id, coalesce(sum(units_sold::DECIMAL(18,0) * price), 0) AS revenue FROM stock_obs WHERE product_id IS NOT NULL GROUP BY ALL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH))::DATE AS month FROM stock_obs),
sold AS (SELECT product_id, date_trunc('month', date)::DATE AS month, sum(units_sold) AS units FROM stock_obs WHERE date IS NOT NULL GROUP BY ALL),
demand AS (SELECT r.product_id, stddev_pop(coalesce(units, 0)) AS sd, avg(coalesce(units, 0)) AS mean
  FROM r CROSS JOIN months LEFT JOIN sold ON sold.product_id = r.product_id AND sold.month = months.month GROUP BY ALL),
ranked AS (SELECT *, coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS higher,
  sum(revenue) FILTER (revenue > 0) OVER () AS total FROM r),
v AS (SELECT product_id, CASE WHEN mean > 0 THEN sd / mean END AS variation FROM demand)
SELECT product_id, revenue::DOUBLE AS revenue,
  CASE WHEN revenue <= 0 THEN 'C' WHEN higher * 100 < total * 80 THEN 'A' WHEN higher * 100 < total * 95 THEN 'B' ELSE 'C' END AS value_class,
  variation, CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM ranked JOIN v USING (product_id)
