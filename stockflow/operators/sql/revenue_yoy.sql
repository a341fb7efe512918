-- Revenue of the latest date's calendar year and the year before, and the growth.
WITH y AS (SELECT year(max(date)) AS y FROM stock_obs),
t AS (
  SELECT coalesce(sum(units_sold * price) FILTER (WHERE year(date) = y - 1), 0)::DOUBLE AS prev_year_revenue,
         coalesce(sum(units_sold * price) FILTER (WHERE year(date) = y), 0)::DOUBLE AS current_year_revenue
  FROM stock_obs, y)
SELECT prev_year_revenue, current_year_revenue,
       CASE WHEN prev_year_revenue > 0 THEN (current_year_revenue - prev_year_revenue) / prev_year_revenue * 100 ELSE 0.0 END AS growth_pct
FROM t
