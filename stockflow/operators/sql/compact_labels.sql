-- Store-and-category revenue with its short chart label.
WITH r AS (
  SELECT store_id, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
  FROM stock_obs WHERE store_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT store_id, category, revenue,
       CASE WHEN revenue IS NULL OR revenue = 0 THEN '0'
            WHEN abs(revenue) >= 1000000 THEN format('{:.1f}', revenue / 1000000) || 'M'
            WHEN abs(revenue) >= 1000 THEN format('{:.1f}', revenue / 1000) || 'K'
            ELSE format('{:,.0f}', revenue) END AS label
FROM r
